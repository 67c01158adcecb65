"""Keyed tables kept as an append-only log of changes.

A streaming job that keeps a keyed table current appends, for each
micro-batch, only the rows that batch changed, into its own folder
``batch=<id>``. A write costs as much as the change, not as the table.
Replaying a batch after a restart rewrites the same folder with the same
rows, so every batch lands exactly once.

The current table is read by folding the log: by default, for every key, the
rows written by the newest batch that touched that key (a key may own several
rows, such as one curated row per genre of a film; they are replaced
together).

So that reads do not grow with the number of batches, every ``compact_every``
batches the batch folder holds the whole folded table instead of just the
change, and an empty ``_FULL`` marker is added once it is complete. Readers
start from the newest marked folder, and Spark prunes the older ``batch=``
folders. A full folder shadows everything older on its own, so a missing
marker only costs a longer read, never a wrong one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.landed import write_parquet

BATCH = "batch"
FULL_MARKER = "_FULL"


class ChangeLog:
    """An append-only log of keyed changes under ``path``.

    ``fold`` turns log rows (with their ``batch``) into current rows; the
    default keeps, per key, the rows of the newest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._fold = fold

    # -- file system ---------------------------------------------------------

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        jvm, fs = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={int(batch_id)}"

    def _latest_full(self, before: int | None = None) -> int | None:
        """The newest batch below ``before`` whose folder is a marked full table."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return None
        newest = None
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not status.isDirectory() or not name.startswith(f"{BATCH}="):
                continue
            number = int(name.split("=", 1)[1])
            if before is not None and number >= before:
                continue
            if (newest is None or number > newest) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), FULL_MARKER)
            ):
                newest = number
        return newest

    # -- writing ---------------------------------------------------------------

    def append(self, changes: DataFrame, batch_id: int, compact_every: int | None = None) -> None:
        """Store the rows changed by batch ``batch_id``, replacing any earlier
        write of the same batch. With ``compact_every``, every such batch
        stores the whole folded table instead."""
        folder = self._folder(batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            current = changes.withColumn(BATCH, F.lit(int(batch_id)))
            earlier = self.log(upto=batch_id - 1)
            if earlier is not None:
                current = earlier.unionByName(current)
            write_parquet(self.fold(current).drop(BATCH), folder)
            jvm, fs = self._fs()
            fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{FULL_MARKER}"), True).close()
        else:
            write_parquet(changes, folder)

    # -- reading ---------------------------------------------------------------

    def log(self, upto: int | None = None) -> DataFrame | None:
        """Log rows with their ``batch`` from the newest full folder on (up to
        batch ``upto`` when given); None before the first batch."""
        if not self._exists(self.path):
            return None
        start = self._latest_full(before=None if upto is None else upto + 1)
        rows = self.spark.read.option("basePath", self.path).parquet(self.path)
        if start is not None:
            rows = rows.where(F.col(BATCH) >= start)
        if upto is not None:
            rows = rows.where(F.col(BATCH) <= upto)
        return rows

    def newest(self, log: DataFrame) -> DataFrame:
        """Rows of the newest batch per key (``batch`` dropped), for log rows
        covering every version of the keys they hold."""
        # rank() = 1 keeps every row of the newest batch of a key; the filter on
        # the rank lets each task drop older rows before the shuffle.
        newest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
        ranked = log.withColumn("_age", F.rank().over(newest))
        return ranked.where(F.col("_age") == 1).drop("_age", BATCH)

    def fold(self, log: DataFrame) -> DataFrame:
        """Current rows from log rows (with ``batch``)."""
        return self._fold(log).drop(BATCH) if self._fold else self.newest(log)

    def current(self, upto: int | None = None) -> DataFrame | None:
        """The current table (up to batch ``upto`` when given), or None
        before the first batch."""
        log = self.log(upto=upto)
        return None if log is None else self.fold(log)
