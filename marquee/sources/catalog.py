"""Session catalog helpers: named views, schema reports and previews.

SQL reports address tables by name. These helpers register DataFrames and SQL
definitions as temporary views, drop them again, and turn a schema into a
small table so it can be stored or compared like any other result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` for SQL, replacing an earlier temporary view of that name."""
    df.createOrReplaceTempView(name)
    return df


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Define a lazy temporary view from SQL text; views may stack on views.
    Nothing is read until a query over the view runs."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")
    return spark.table(name)


def drop_view_if_exists(spark: SparkSession, name: str) -> bool:
    """Remove a temporary view if present; no error when absent.

    Only session views are dropped. A persistent table of the same name is
    left alone, since removing stored data must be an explicit decision.
    Returns whether a view was removed.
    """
    return bool(spark.catalog.dropTempView(name))


def drop_relation(spark: SparkSession, name: str) -> None:
    """Remove every view and table that SQL finds under ``name``; no error when there
    is none.

    No data is deleted. A table whose files lie in a folder of their own leaves them
    there; one that would take its files with it is renamed to ``<name>_replaced_<id>``.
    """
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        spark.sql(f"ALTER TABLE `{name}` RENAME TO `{name}_replaced_{uuid.uuid4().hex[:12]}`")
    else:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} `{name}`")


def relation_exists(spark: SparkSession, name: str) -> bool:
    """Whether ``name`` resolves to a table or view in the session."""
    return bool(spark.catalog.tableExists(name))


SCHEMA_REPORT = StructType(
    [StructField("col_name", StringType(), False), StructField("data_type", StringType(), False)]
)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and type names of ``df``, in column order, as a table.

    Only the schema is used; no data is read.
    """
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of ``df`` (all if fewer), in no particular order."""
    return df.limit(n)
