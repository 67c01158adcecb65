"""Films listed under several ids, with rows made up for the test."""

from __future__ import annotations

from marquee.operators.merged_films import merged_film_stats
from tests.helpers import collect, movies_frame, normalise, ratings_frame


def test_matches_carry_over_between_ids_and_titles(spark):
    movies = movies_frame(spark, [
        ("5", "Quiet  Harbor (1994) ", None), ("3", "quiet harbor (1994)", None),
        ("3", "Still Bay (1994)", None), ("9", "STILL BAY (1994)", None),
        ("7", "No Year", None), ("8", "No Year", None), ("x", "Still Bay (1994)", None),
    ])
    ratings = ratings_frame(spark, [
        ("1", "5", "4.0", "1"), ("1", " 09", " 1.0", "1"), ("1", "3", "bad", "1"), ("1", "8", "2", "1"), ("1", "4", "5", "1"),
    ])
    assert normalise(collect(merged_film_stats(movies, ratings))) == normalise([
        (3, 3, 3, 2, 2.5), (5, 3, 3, 2, 2.5), (9, 3, 3, 2, 2.5), (7, 7, 1, 0, None), (8, 8, 1, 1, 2.0),
    ])
