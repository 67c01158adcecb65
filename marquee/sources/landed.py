"""Reading the delivered (raw) tables and writing curated Parquet.

Deliveries come as CSV with a header row or as Parquet files whose columns are
all text. Either way the reader binds columns by header name, never by
position, and hands back every requested column as a string, exactly as a CSV
reader without type inference would. Only the requested columns are selected,
so a Parquet scan reads nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of the three deliveries.
MOVIES_COLUMNS = ("movieId", "title", "genres")
RATINGS_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def _format_of(path: str) -> str:
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def read_text_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    fmt: str | None = None,
    escape: str = '"',
) -> DataFrame:
    """Read a delivered table with ``columns`` bound by header name, all as text.

    ``fmt`` is ``"csv"`` or ``"parquet"``; by default it follows the file
    extension. CSV is read with a header, no schema inference, no trimming
    (blanks around a value are part of the delivery) and ``escape`` as the
    quote escape, so doubled quotes inside quoted titles survive.
    """
    fmt = fmt or _format_of(path)
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", escape)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported delivery format: {fmt}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_movies(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw film catalogue: movieId, title, genres as text."""
    return read_text_table(spark, path, MOVIES_COLUMNS, fmt)


def read_ratings(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A raw ratings delivery: userId, movieId, rating, timestamp as text."""
    return read_text_table(spark, path, RATINGS_COLUMNS, fmt)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet to ``path``, replacing any earlier content.

    Spark's file committer publishes the files only when the job succeeds, so
    rerunning after a failure leaves exactly one complete copy.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] = ()) -> DataFrame:
    """Read a curated Parquet folder, optionally reselecting ``columns`` in order
    (a round trip makes every field nullable and moves partition columns last)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
