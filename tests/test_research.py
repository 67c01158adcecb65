"""The research release against a brute-force version, on made-up ratings."""

from __future__ import annotations

import random

from marquee.operators.research import research_release, well_covered
from marquee.plans import runs
from marquee.sources.catalog import drop_relation
from tests.helpers import collect, ratings_frame


def core(pairs: set[tuple], films: int, users: int) -> set[tuple]:
    """Drop one user or film at a time until all have enough."""
    while True:
        own = {u: [p for p in pairs if p[0] == u] for u, _ in pairs}
        seen = {m: [p for p in pairs if p[1] == m] for _, m in pairs}
        short = next((x for x in own.values() if len(x) < films), None) or next(
            (x for x in seen.values() if len(x) < users), None
        )
        if short is None:
            return pairs
        pairs = pairs - set(short)


def test_only_well_covered_users_and_films_stay(spark):
    rng = random.Random(5)
    pairs = {(int(30 * rng.random() ** 2), int(25 * rng.random() ** 2)) for _ in range(300)}
    # A chain that comes apart link by link.
    pairs |= {(100 + i, 200 + i + k) for i in range(6) for k in (0, 1)}
    table = spark.createDataFrame(sorted(pairs), "user_id long, movie_id int")
    for films, users in ((2, 2), (5, 4), (8, 8), (50, 1)):
        expected = core(pairs, films, users)
        assert {tuple(r) for r in well_covered(table, films, users).select("user_id", "movie_id").collect()} == expected
    assert core(pairs, 5, 4) and not core(pairs, 50, 1)


def test_release_takes_last_ratings_and_hides_users(spark):
    rows = [(str(1000 + u), str(m), "3.0", str(u + m)) for u in range(25) for m in range(22)]
    rows += [(" 1000 ", "0", "4.5", "99"), ("1000", "0", "4.0", "99"), ("1000", "1", "9", "99"), ("7", "1", "2.0", "1")]
    rows += [("x", "1", "2.0", "1"), ("1001", None, "2.0", "1"), ("1001", "3", None, "1")]
    first, second = (collect(research_release(ratings_frame(spark, rows))) for _ in range(2))
    assert len(first) == len(second) == 25 * 22
    assert {r[0] for r in first} == set(range(1, 26))
    assert sorted(r[1:] for r in first) == sorted(r[1:] for r in second)
    assert [r[1:] for r in first if r[3] == 99] == [(0, 4.5, 99)]
    # Numbers are drawn anew, and don't follow the order of the users.
    order = lambda release: [u for _, u in sorted((r[3], r[0]) for r in release if r[1] == 21)]
    assert order(first) != order(second) and order(first) != sorted(order(first))
    assert collect(research_release(ratings_frame(spark, rows[:5]))) == []


def test_a_new_release_replaces_the_earlier_one(spark, data_dir):
    first = runs.research_release_job(spark, f"{data_dir}/sf0.01")
    rows = first.count()
    second = runs.research_release_job(spark, f"{data_dir}/sf0.01")
    assert first.columns == ["release_user", "movie_id", "rating", "rated_at"]
    assert first.count() == second.count() == spark.table("research_release").count() == rows > 0
    drop_relation(spark, "research_release")
