"""Where jobs keep the folders they write.

Jobs write their stored tables, streaming checkpoints and snapshots under the
shared folder that the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session and never changed here; a deployment (or a test) that
has none must set it before running a job that stores data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job``; nothing is created yet.

    Each run gets its own folder so that results returned lazily by an earlier
    run stay readable while a later run writes.
    """
    return f"{work_root(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, so that later steps start
    from files every executor can reach."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(file_system.exists(hadoop_path))
