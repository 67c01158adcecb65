"""Recommendations against a brute-force ranking of every user and film, and
global positions against a plain sort."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.functions import int32, int64
from marquee.operators import quality, rating_model, recommend, stats
from marquee.operators.ranking import global_positions
from marquee.plans import runs
from tests.helpers import plan_for_large_tables


def test_global_positions_number_rows_in_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("v")).repartition(7)
    got = [(r["v"], r["position"]) for r in global_positions(df, [F.col("v").desc()]).collect()]
    values = sorted((v for v, _ in got), reverse=True)
    assert sorted(got, key=lambda r: r[1]) == [(v, i + 1) for i, v in enumerate(values)]


@pytest.mark.parametrize("chunk", [4096, 3])
def test_recommendations_match_brute_force(spark, data_dir, chunk):
    tables = os.path.join(data_dir, "sf0.01")
    history = runs.ratings(spark, tables)
    model = rating_model.fit_bias_model(stats.valid_ratings(history, require_time=False))
    rated = history.select(
        int64("userId").alias("user_id"), int32("movieId").alias("movie_id")
    ).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    films = quality.catalogue_ids(runs.movies(spark, tables))
    got = recommend.recommend_unrated(model, films, rated, k=10, head=20, chunk=chunk)
    text = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    got_rows = {}
    for r in got.collect():
        got_rows.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"], r["score"]))

    bias = {r["movie_id"]: r["film_bias"] for r in model.films.collect()}
    film_ids = [r["movie_id"] for r in films.collect()]
    order = sorted(film_ids, key=lambda m: (-bias.get(m, 0.0), m))
    seen = {}
    for r in rated.collect():
        seen.setdefault(r["user_id"], set()).add(r["movie_id"])
    users = dict.fromkeys(seen, 0.0) | {r["user_id"]: r["user_bias"] for r in model.users.collect()}
    assert set(got_rows) == set(users)
    for user, user_bias in users.items():
        expected = [m for m in order if m not in seen.get(user, set())][:10]
        ranked = sorted(got_rows[user])
        assert [m for _, m, _ in ranked] == expected
        assert [rank for rank, _, _ in ranked] == list(range(1, len(expected) + 1))
        for _, m, score in ranked:
            assert abs(score - min(5.0, max(0.5, model.mean + user_bias + bias.get(m, 0.0)))) < 1e-9


def test_ratings_are_not_sorted_by_film(spark):
    rated = spark.createDataFrame([(1, 7, 4.0), (2, 8, 3.0)], "user_id long, movie_id int, rating float")
    model = rating_model.fit_bias_model(rated)
    plan = plan_for_large_tables(spark, lambda: model.predict(rated))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    plan = plan_for_large_tables(spark, lambda: recommend.recommend_unrated(model, rated.select("movie_id"), rated))
    assert "ShuffledHashJoin [movie_id" in plan
