"""Tables published under fixed names."""

from __future__ import annotations

import uuid

from marquee.plans.publish import publish_tables
from marquee.sources.catalog import drop_relation, relation_exists
from tests.helpers import collect


def test_publishing_replaces_views_and_tables(spark):
    name = f"Films_{uuid.uuid4().hex[:8]}"
    spark.range(3).createOrReplaceTempView(name)
    spark.sql(f"CREATE VIEW default.{name} AS SELECT 1 AS other")
    first = spark.createDataFrame([(1, None), (1, None), (2, "")], "id int, Title string")
    expected = [(name, 1, "id", "int", 3, 0), (name, 2, "Title", "string", 3, 2)]
    assert collect(publish_tables(spark, {name: first})) == expected
    assert collect(publish_tables(spark, {name: first})) == expected
    assert spark.table(name).count() == 3
    publish_tables(spark, {name: spark.range(2)})
    assert spark.table(name).columns == ["id"]
    drop_relation(spark, name)
    drop_relation(spark, name)
    assert not relation_exists(spark, name)


def test_dropping_a_name_keeps_stored_rows(spark):
    name = f"kept_{uuid.uuid4().hex[:8]}"
    spark.range(4).write.saveAsTable(name)
    drop_relation(spark, name)
    assert not relation_exists(spark, name)
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_replaced_")]
    assert [spark.table(t).count() for t in kept] == [4]


def test_a_table_may_be_published_from_itself(spark):
    name = f"again_{uuid.uuid4().hex[:8]}"
    publish_tables(spark, {name: spark.range(3)})
    publish_tables(spark, {name: spark.table(name).where("id > 0")})
    assert sorted(collect(spark.table(name))) == [(1,), (2,)]
    drop_relation(spark, name)
