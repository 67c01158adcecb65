"""Estimates against exact answers, and the rating model against a baseline on
held-out ratings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import estimates, rating_model, stats
from marquee.plans import runs
from tests.helpers import reference_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_raters_within_error(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    got = {r["movie_id"]: r["raters"] for r in runs.approx_distinct_raters_by_movie(spark, tables).collect()}
    exact = dict(reference_rows(tables, estimates.EXACT_DISTINCT_RATERS_REFERENCE_SQL))
    assert set(got) == set(exact)
    errors = [abs(got[k] - c) / c for k, c in exact.items()]
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 <= 0.05
    assert sum(e > 0.2 for e in errors) <= len(errors) / 1000
    assert max(errors) <= 0.35
    assert all(abs(got[k] - c) <= 5 for k, c in exact.items() if c < 100)


def test_median_position_within_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = {r["genre"]: (r["n"], r["median"]) for r in runs.approx_median_rating_by_genre(spark, tables).collect()}
    scores = {
        genre: sorted(values)
        for genre, values in reference_rows(tables, """
            WITH g AS (SELECT TRY_CAST(trim("movieId") AS INTEGER) AS movie_id,
                              unnest(string_split(genres, '|')) AS genre FROM movies_raw),
                 r AS (SELECT TRY_CAST(trim("movieId") AS INTEGER) AS movie_id,
                              TRY_CAST(trim(rating) AS FLOAT) AS score FROM ratings_raw
                       WHERE regexp_full_match("movieId", '\\s*[+-]?[0-9]+\\s*'))
            SELECT genre, list(score) FROM g JOIN r USING (movie_id)
            WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY genre""")
    }
    assert set(got) == set(scores)
    for genre, values in scores.items():
        n, median = got[genre]
        assert n == len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == median]
        assert positions and min(abs(p - n / 2) for p in positions) <= max(0.01 * n, 0.5)


def test_rating_model_beats_film_means_and_reloads(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    training = stats.valid_ratings(runs.ratings(spark, tables), require_time=False)
    model = rating_model.fit_bias_model(training)
    path = os.path.join(scratch, "model")
    model.save(path)
    loaded = rating_model.BiasModel.load(spark, path)
    later = stats.valid_ratings(runs.new_ratings(spark, tables), require_time=False)
    scored = loaded.predict(later)
    film_means = training.groupBy("movie_id").agg(F.avg("rating").alias("film_mean"))
    baseline = scored.join(film_means, "movie_id")
    ours = rating_model.rmse(scored).first()["rmse"]
    reference = rating_model.rmse(baseline, prediction="film_mean").first()["rmse"]
    assert ours <= 0.95 * reference
    assert scored.count() == baseline.count()
    assert scored.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    again = model.predict(later).select("user_id", "movie_id", "prediction").collect()
    assert sorted(again) == sorted(scored.select("user_id", "movie_id", "prediction").collect())
