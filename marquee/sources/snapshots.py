"""A commit log for stored tables, with optional whole snapshots.

Plain Parquet has no transactions, so stored tables that change when a
delivery arrives publish each change with an append-only commit log:

    <table>/commits/                 one small Parquet file per commit
    <table>/snapshots/<id>/<part>/   complete Parquet data of one version, if any

A change first writes its data (a complete snapshot here, or a layer of a
:class:`~marquee.plans.refresh.LayeredStore`), then appends one commit row
naming the delivery it applied; the row's version number is what readers
follow. A stop before the commit row lands leaves the previous version
current, so the change can simply be rerun; because each commit records its
delivery, applying the same delivery again is recognised and skipped. One
writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from marquee.sources.landed import write_parquet

COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("snapshot", StringType(), False),
        StructField("delivery", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)


class SnapshotTable:
    """A stored table of one or more named parts, changed by whole snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = f"{self.path}/commits"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def _commit_log(self) -> DataFrame | None:
        if not self._exists(self._commits):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits)

    def _head(self):
        log = self._commit_log()
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0] if rows else None

    def version(self) -> int:
        """Newest committed version, or -1 for a table with no commit yet."""
        head = self._head()
        return -1 if head is None else int(head["version"])

    def has_applied(self, delivery: str) -> bool:
        """Whether a commit already recorded ``delivery``."""
        log = self._commit_log()
        if log is None:
            return False
        return bool(log.where(F.col("delivery") == delivery).limit(1).count())

    def read(self, part: str) -> DataFrame | None:
        """The newest committed copy of ``part``, or None before the first commit."""
        head = self._head()
        if head is None:
            return None
        return self.spark.read.parquet(f"{self.path}/snapshots/{head['snapshot']}/{part}")

    def commit(self, parts: Mapping[str, DataFrame], delivery: str) -> int:
        """Write every part as one new snapshot, then publish it with a commit row.

        Returns the new version. Parts are written in full before the commit
        row is appended, so readers never see a half-written version.
        """
        snapshot = uuid.uuid4().hex
        for name, df in parts.items():
            write_parquet(df, f"{self.path}/snapshots/{snapshot}/{name}")
        version = self.version() + 1
        row = [(version, snapshot, delivery, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        (
            self.spark.createDataFrame(row, COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(self._commits)
        )
        return version
