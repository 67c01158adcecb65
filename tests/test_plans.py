"""Physical plans: per-group limits before the shuffle, pushed filters and
pruned columns at the Parquet scan, top-k for listings, partial aggregation,
and no Python in any plan."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.silver import SILVER_COLUMNS
from marquee.plans import reports, runs
from marquee.sources.landed import read_parquet, write_parquet


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def stored_silver(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run-plans") / "silver")
    write_parquet(runs.typed_silver(spark, tables), path)
    return read_parquet(spark, path, SILVER_COLUMNS)


def test_best_per_group_limits_each_group_before_the_shuffle(stored_silver):
    text = plan(reports.best_by_year(stored_silver))
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_genre_filter_reaches_the_scan(stored_silver):
    text = plan(reports.best_action_by_year(stored_silver))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(genre,Action)" in pushed and "IsNotNull(year)" in pushed


def test_rating_stats_reads_two_columns_and_aggregates_partially(spark, tables):
    text = plan(runs.rating_stats(spark, tables))
    assert "ReadSchema: struct<movieId:string,rating:string>" in text
    assert "partial_count" in text and "partial_avg" in text


def test_listing_is_a_top_k(spark, tables):
    assert "TakeOrderedAndProject" in plan(runs.listing_by_year(spark, tables))


def test_curated_table_aggregates_before_joining_and_explodes_after(spark, tables):
    text = full_plan(runs.typed_silver(spark, tables))
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    generate = optimized.index("Generate explode")
    join = optimized.index("Join Inner")
    aggregate = optimized.index("Aggregate")
    assert generate < join < aggregate  # printed top-down: explode above join above aggregate


@pytest.mark.parametrize(
    "name",
    ["best_by_year", "top_rated_by_year", "listing_by_genre", "top_n_by_genre", "rating_stats",
     "ratings_quarantine", "movies_quarantine", "approx_median_rating_by_genre"],
)
def test_no_python_in_plans(spark, tables, name):
    text = plan(getattr(runs, name)(spark, tables))
    assert "EvalPython" not in text and "PythonUDF" not in text


PLANNED_QUERIES = [
    "movies_typed", "ratings_typed", "release_year", "genre_rows", "rating_stats",
    "rating_stats_raw_key", "typed_silver", "untyped_silver", "best_by_year", "best_by_genre",
    "best_action_by_year", "best_romance_by_year", "best_by_year_sql", "best_by_genre_sql",
    "best_by_genre_year", "most_rated_by_year", "top_n_by_year", "top_n_by_genre",
    "top_rated_overall", "genre_summary", "year_summary", "sql_views_job", "sql_best_by_year",
    "sql_best_by_genre", "top_rated_by_year", "top_rated_by_genre", "listing_by_year",
    "listing_by_genre", "ratings_exact_dedup", "late_delivery_rows", "rerated_pairs",
    "rating_histogram", "rating_text_profile", "id_text_variants", "unrated_movies",
    "genre_vocabulary", "approx_distinct_raters_by_movie", "approx_median_rating_by_genre",
    "approx_most_rated_movies", "best_by_year_weighted", "rating_activity_by_month",
]


@pytest.mark.parametrize("name", PLANNED_QUERIES)
def test_no_query_pairs_rows_without_a_key(spark, tables, name):
    text = plan(getattr(runs, name)(spark, tables))
    assert "CartesianProduct" not in text
    assert "NestedLoopJoin" not in text


def test_hot_film_lookup_is_salted_when_not_broadcast(spark, data_dir):
    from marquee.operators import quality

    # One film holds about a tenth of all ratings. When the id list is too
    # large to broadcast, the catalogue lookup must shuffle on the film id and
    # a salt, so that film's ratings are spread over several tasks.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        tables = os.path.join(data_dir, "sf0.01")
        ratings = runs.ratings(spark, tables)
        classified = quality.classify_ratings(ratings, runs.movies(spark, tables), broadcast_rows=0)
        per_task = (
            classified.where(F.col("movie_id") == 142)
            .groupBy(F.spark_partition_id().alias("task"))
            .count()
            .collect()
        )
        text = plan(classified)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin" in text
    assert "hashpartitioning(movie_id" in text and "_salt" in text
    assert len(per_task) > 1


def test_small_catalogue_lookup_is_broadcast(spark, tables):
    from marquee.operators import quality

    classified = quality.classify_ratings(runs.ratings(spark, tables), runs.movies(spark, tables))
    text = plan(classified)
    assert "BroadcastHashJoin" in text and "_salt" not in text
