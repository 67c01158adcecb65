"""Reading tables, storing intermediate results and carrying rows through operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import salted_lookup
from marquee.sources.storage import new_run_dir

ROW = "row"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only the tasks it was running. The folder comes from
    ``spark.checkpoint.dir``; a session without one gets an error.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that no working column can clash
    with a column of the input."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW)


def unpacked(df: DataFrame, **added: Column) -> DataFrame:
    """The packed input columns followed by ``added``; an added column replaces
    an input column of the same name (compared without case)."""
    names = {name.lower() for name in added}
    fields = [f for f in df.schema[ROW].dataType.names if f.lower() not in names]
    return df.select(
        *[F.col(ROW).getField(f).alias(f) for f in fields],
        *[column.alias(name) for name, column in added.items()],
    )


def word_count(text: Column) -> Column:
    """Number of words, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def looked_up(big: DataFrame, small: DataFrame, key: str, most_rows: int = 100_000) -> DataFrame:
    """Inner join of ``big`` with ``small`` (stored, one row per ``key``).

    ``small`` is broadcast after counting its rows; beyond ``most_rows`` the join
    shuffles, with each key spread over several tasks.
    """
    if small.count() <= most_rows:
        return big.join(F.broadcast(small), key)
    return salted_lookup(big, small, key, "inner")


def in_slices(batches: Iterator[pa.RecordBatch], most_bytes: int, most_rows: int) -> Iterator[pa.RecordBatch]:
    """Smaller batches, each with at most ``most_rows`` rows and about ``most_bytes`` of
    text at most, or a single row."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = min(start + most_rows, max(start + 1, int(np.searchsorted(size, before + most_bytes, "right"))))
            yield batch.slice(start, end - start)
            start = end
