"""Publishing tables under fixed names for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.catalog import drop_relation
from marquee.sources.storage import new_run_dir

REPORT_SCHEMA = (
    "table_name string, position int, column_name string, data_type string, row_count bigint, null_count bigint"
)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` of the current database and return that table.

    Whatever had the name before is dropped from the catalog. Each table gets a fresh
    folder, so ``df`` may come from the table that it replaces, and queries that still
    read the earlier one can finish.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "published")
    df.write.parquet(folder)
    drop_relation(spark, name)
    spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
    return spark.table(name)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish each of ``tables`` under its name and report what SQL users now find:
    one row per table and column, with the table's rows and the column's nulls."""
    report = []
    for name, df in tables.items():
        table = publish_table(df, name)
        # One row of counts per table reaches the driver.
        rows, *filled = table.agg(F.count(F.lit(1)), *[F.count(f"`{c}`") for c in table.columns]).first()
        report += [
            (name, position, field.name, field.dataType.simpleString(), rows, rows - known)
            for position, (field, known) in enumerate(zip(table.schema, filled, strict=True), start=1)
        ]
    return spark.createDataFrame(report, REPORT_SCHEMA)
