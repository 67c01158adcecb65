"""Loading CSV deliveries, each with its own column order, into one raw table.

The stream carries file names, not rows, so Spark's checkpoint records which files
have been taken and later runs read only new ones. A micro-batch looks up the header
of each of its files and reads the files that share a header together. It writes
into a folder of its own, named for the batch; a batch that Spark repeats after a stop
replaces that folder, so no row is lost or doubled. Files that lack a column are set
aside whole: their names and what they lack go to a second table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from marquee.sources.landed import RATINGS_COLUMNS, write_parquet

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
REJECTED_SCHEMA = "path string, missing array<string>"
HEADERS_AT_ONCE = 16


def _csv(spark: SparkSession):
    return spark.read.option("header", True).option("escape", '"')


def start_csv_landing(
    spark: SparkSession,
    source: str,
    table: str,
    rejected: str,
    checkpoint: str,
    columns: Sequence[str] = RATINGS_COLUMNS,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Load the CSV files under ``source`` (a folder or glob) that ``checkpoint``
    doesn't know yet, then stop.

    ``table`` receives ``columns`` as text, bound by header name and unchanged, with
    empty text as NULL; ``rejected`` receives the name of each file that lacks one of
    them. A file of no bytes is passed over. Read both with :func:`landed_rows` and :func:`rejected_files`.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        paths = [row["path"] for row in batch.select("path").collect()]  # at most max_files_per_trigger names
        with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
            headers = list(pool.map(lambda path: tuple(_csv(session).csv(path).columns), paths))
        alike, lacking = defaultdict(list), []
        for path, header in zip(paths, headers, strict=True):
            missing = [c for c in columns if c not in header]
            if missing:
                lacking.append((path, missing))
            else:
                alike[header].append(path)
        rows = session.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
        for files in alike.values():
            text = _csv(session).csv(files)
            rows = rows.union(text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]))
        write_parquet(rows, f"{table}/batch={batch_id}")
        write_parquet(session.createDataFrame(lacking, REJECTED_SCHEMA), f"{rejected}/batch={batch_id}")

    return (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source)
        .select("path")
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows loaded so far."""
    return spark.read.parquet(table).drop("batch")


def rejected_files(spark: SparkSession, rejected: str) -> DataFrame:
    """Files set aside so far: path, and the columns they lack."""
    return spark.read.parquet(rejected).drop("batch")
