"""Where the typed, SQL-views and text-keyed curated tables differ.

The catalogue and ratings rows below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from marquee.operators.silver import typed_silver, untyped_silver
from tests.helpers import movies_frame, ratings_frame


def _stats(df):
    return sorted((r["movie_id"], r["rating_count"], r["rating_avg"]) for r in df.collect())


def test_sql_reports_rank_as_the_others_do(spark):
    from marquee.plans import reports

    nan = float("nan")
    rows = [
        (3, "C", 2000, "Action", 5, 4.0), (2, "B", 2000, "Drama", 5, 4.0), (2, "A", 2000, "Action", 5, 4.0),
        (None, "N", 2000, "Action", 5, 4.0), (4, "D", 2001, "Action", 1, None), (5, "E", 2001, "Drama", 1, 0.5),
        (6, "F", 2002, "Romance", 1, nan), (7, "G", 2002, "Romance", 9, 5.0), (8, "H", None, "Romance", 9, 5.0),
        (9, "I", 2003, None, 9, None), (10, "J", 2003, None, None, None), (11, "K", 2003, "", 10, None),
    ]
    schema = "movie_id int, movie_name string, year int, genre string, rating_count long, rating_avg double"
    silver = spark.createDataFrame(rows, schema)
    silver.createOrReplaceTempView("ranked_films")
    for name in ("best_by_year", "best_by_genre", "best_action_by_year", "best_romance_by_year"):
        expected = getattr(reports, name)(silver)
        found = getattr(reports, f"{name}_sql")(spark, "ranked_films")
        assert found.columns == expected.columns
        assert list(map(str, found.collect())) == list(map(str, expected.collect()))


def test_out_of_range_times_do_not_fail_the_jobs(spark):
    from marquee.operators import quality

    # Made-up rows: one rating dated far beyond any representable instant.
    movies = movies_frame(spark, [("1", "A (2000)", "Drama")])
    ratings = ratings_frame(spark, [("1", "1", "4.0", "99999999999999999"), ("2", "1", "3.0", "5")])
    rows = sorted(quality.ratings_validated(ratings, movies).collect(), key=lambda r: r["user_id"])
    assert [r["rated_at"] is None for r in rows] == [True, False]
    months = quality.monthly_activity(ratings).collect()
    assert sum(r["ratings"] for r in months) == 2
