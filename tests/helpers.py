"""Helpers for tests: small all-text tables and DuckDB reference runs."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("movies_raw", "ratings_raw", "new_ratings_raw")


def text_frame(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """A DataFrame whose listed columns are all nullable strings."""
    schema = ", ".join(f"{c} string" for c in columns.split(","))
    return spark.createDataFrame(rows, schema)


def movies_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return text_frame(spark, "movieId,title,genres", rows)


def ratings_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return text_frame(spark, "userId,movieId,rating,timestamp", rows)


def reference_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB ``sql`` over the raw tables of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()


def normalise(rows) -> list[tuple]:
    """Rows as comparable tuples, in a canonical order; floats rounded to 9
    places, NaN and timestamps as text."""
    out = []
    for row in rows:
        values = []
        for v in row:
            if isinstance(v, float):
                v = "nan" if math.isnan(v) else round(v, 9)
            elif hasattr(v, "isoformat"):
                v = v.isoformat()
            values.append(v)
        out.append(tuple(values))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def collect(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def plan_for_large_tables(spark: SparkSession, query) -> str:
    """The plan of the DataFrame that ``query()`` builds when no table is small enough to be
    sent whole to every task."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        return query()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
