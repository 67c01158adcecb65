"""Reading, writing and the session catalog."""

from __future__ import annotations

import os

from marquee.operators.silver import SILVER_COLUMNS, typed_silver
from marquee.plans import runs
from marquee.plans.jobs import listing_sql
from marquee.sources.catalog import (
    define_view,
    describe_schema,
    drop_view_if_exists,
    preview,
    register_view,
    relation_exists,
)
from marquee.sources.landed import read_parquet, read_text_table, write_parquet
from tests.helpers import collect, movies_frame, normalise, ratings_frame


def test_overwrite_twice_keeps_one_copy(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.range(5)
    write_parquet(df, path)
    write_parquet(df, path)
    assert read_parquet(spark, path).count() == 5


def test_parquet_round_trip_keeps_types_and_order(spark, data_dir, scratch):
    silver = runs.typed_silver(spark, os.path.join(data_dir, "sf0.001"))
    path = os.path.join(scratch, "silver")
    write_parquet(silver, path)
    back = read_parquet(spark, path, SILVER_COLUMNS)
    assert collect(describe_schema(spark, back)) == collect(describe_schema(spark, silver))
    assert normalise(collect(back)) == normalise(collect(silver))


def test_empty_input_gives_empty_curated_table(spark):
    silver = typed_silver(movies_frame(spark, []), ratings_frame(spark, []))
    assert silver.count() == 0
    assert [f.name for f in silver.schema.fields] == list(SILVER_COLUMNS)


def test_csv_columns_bind_by_header_name(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    # A made-up delivery whose header lists the columns in another order.
    with open(path, "w", encoding="utf-8") as f:
        f.write("timestamp,rating,movieId,userId\n5,4.5,7,1\n")
    row = read_text_table(spark, path, ["userId", "movieId", "rating", "timestamp"]).first()
    assert tuple(row) == ("1", "7", "4.5", "5")


def test_views_define_drop_and_report(spark):
    register_view(spark.range(3), "io_numbers")
    define_view(spark, "io_even", "SELECT id FROM io_numbers WHERE id % 2 = 0")
    assert spark.table("io_even").count() == 2
    assert drop_view_if_exists(spark, "io_even") is True
    assert drop_view_if_exists(spark, "io_even") is False
    assert not relation_exists(spark, "io_even")


def test_silver_schema_report(spark, data_dir):
    rows = collect(runs.silver_schema(spark, os.path.join(data_dir, "sf0.001")))
    assert rows == [
        ("movie_id", "int"), ("movie_name", "string"), ("year", "int"),
        ("genre", "string"), ("rating_count", "bigint"), ("rating_avg", "double"),
    ]


def test_preview_is_a_sub_multiset(spark, data_dir):
    silver = runs.typed_silver(spark, os.path.join(data_dir, "odd"))
    rows = collect(preview(silver, 10))
    assert len(rows) == 10
    available = {}
    for row in collect(silver):
        available[row] = available.get(row, 0) + 1
    for row in rows:
        available[row] -= 1
        assert available[row] >= 0


def test_silver_sample_is_seeded_and_sized(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    first = runs.silver_sample(spark, tables, seed=5)
    rows = collect(first)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    again = collect(runs.silver_sample(spark, tables, seed=5))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = lambda row: [str(v) for v in row]
    assert sorted(again, key=key) == sorted(rows, key=key)
    curated = collect(runs.typed_silver(spark, tables))
    expected = 0.01 * len(curated)
    assert abs(len(rows) - expected) <= 5 * expected ** 0.5 + 5
    available = {}
    for row in curated:
        available[row] = available.get(row, 0) + 1
    for row in rows:
        available[row] = available.get(row, 0) - 1
        assert available[row] >= 0


def test_rerun_after_a_stop_leaves_one_complete_copy(spark, data_dir, scratch):
    from marquee.plans import jobs

    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "job")
    # A stopped earlier run: part of a different table was left in the folder.
    write_parquet(spark.range(7).withColumnRenamed("id", "leftover"), os.path.join(out, "silver"))
    result = jobs.typed_etl_job(
        spark, f"{tables}/movies_raw.parquet", f"{tables}/ratings_raw.parquet", out,
        view="io_rerun_view", run_reports=False,
    )
    expected = normalise(collect(runs.typed_silver(spark, tables)))
    assert normalise(collect(result.silver)) == expected
    assert [f.name for f in result.silver.schema.fields] == list(SILVER_COLUMNS)


def test_command_line_writes_a_query_result(spark, data_dir, scratch):
    from marquee.__main__ import available_queries, main

    assert {"best_by_year", "typed_etl_job", "streaming_silver"} <= set(available_queries())
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "out")
    main(["release_year", tables, "--out", out])
    assert normalise(collect(read_parquet(spark, out))) == normalise(collect(runs.release_year(spark, tables)))


def test_stored_job_replaces_its_earlier_output(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    first = runs.typed_etl_job(spark, tables, scratch).count()
    runs.typed_etl_job(spark, tables, scratch)
    assert read_parquet(spark, os.path.join(scratch, "silver")).count() == first > 0


def test_listing_takes_any_genre_label(spark):
    rows = [(1, "Quiet Harbor", 1994, "Children's", 4.0), (2, "Still Bay", 1994, "Drama", 5.0)]
    view = spark.createDataFrame(rows, "movie_id int, movie_name string, year int, genre string, rating_avg double")
    register_view(view, "listed")
    assert collect(listing_sql(spark, "listed", "year", "Children's")) == [(1994, "Quiet Harbor", 4.0)]
    drop_view_if_exists(spark, "listed")
