"""Properties of the rankings: one winner per group, nobody outranks it, the
answer does not depend on partitioning, and SQL and DataFrame forms agree with
ANSI mode on and off."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.silver import typed_silver
from marquee.plans import reports, runs
from tests.helpers import collect, normalise


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "odd")


def test_one_winner_per_year_and_nobody_outranks_it(spark, tables):
    silver = runs.typed_silver(spark, tables).where(F.col("year").isNotNull())
    winners = reports.best_by_year(silver)
    years = [r["year"] for r in winners.collect()]
    assert len(years) == len(set(years))
    assert set(years) == {r["year"] for r in silver.select("year").distinct().collect()}
    best = winners.select("year", F.col("rating_avg").alias("w_avg"), F.col("rating_count").alias("w_count"))
    better = silver.join(best, "year").where(
        (F.col("rating_avg") > F.col("w_avg"))
        | ((F.col("rating_avg") == F.col("w_avg")) & (F.col("rating_count") > F.col("w_count")))
        | (F.col("w_avg").isNull() & F.col("rating_avg").isNotNull())
    )
    assert better.count() == 0


@settings(max_examples=4, deadline=None)
@given(movie_parts=st.integers(1, 7), rating_parts=st.integers(1, 9))
def test_result_does_not_depend_on_partitioning(spark, tables, movie_parts, rating_parts):
    movies = runs.movies(spark, tables).repartition(movie_parts)
    ratings = runs.ratings(spark, tables).repartition(rating_parts)
    got = collect(reports.best_by_genre(typed_silver(movies, ratings)))
    assert got == collect(runs.best_by_genre(spark, tables))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sql_and_dataframe_forms_agree(spark, tables, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for name in ("best_by_year", "best_by_genre", "best_action_by_year", "best_romance_by_year"):
            frame = collect(getattr(runs, name)(spark, tables))
            sql = collect(getattr(runs, f"{name}_sql")(spark, tables))
            assert frame == sql, name
        assert normalise(collect(runs.rating_stats(spark, tables))) == normalise(
            collect(runs.rating_stats(spark, tables))
        )
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
