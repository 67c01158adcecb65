"""Similar films, near-equal titles, ratings beside averages, sessions and reach, on rows
made up for the tests and on the delivered tables."""

from __future__ import annotations

import os
import random

import pytest

from marquee.operators import activity, near_titles, reach
from marquee.plans import runs
from tests.helpers import collect, movies_frame, normalise, plan_for_large_tables, ratings_frame, reference_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_titles_are_found(spark):
    rng, letters = random.Random(7), "abcé 中"
    titles = {f"{''.join(rng.choices(letters, k=rng.randint(0, 9)))} ({year})" for year in (1994, 2001) for _ in range(120)}
    titles |= {"  Quiet   Harbor (1994)", "quiet harbor (1994)", "Quite Harbor (1994)", "Quiet Harbour (1995)", "No year", "(1994)"}
    compared = {(t[t.index("(") :], " ".join(t.translate(str.maketrans(near_titles.CAPITALS, near_titles.SMALL)).split(" ")).strip()) for t in titles if "(" in t}
    compared = {(year, " ".join(x for x in t.split(" ") if x)) for year, t in compared}
    want = {
        (a, b, edit_distance(a, b)) for y, a in compared for z, b in compared if y == z and a < b and edit_distance(a, b) <= 2
    }
    movies = movies_frame(spark, [(str(i), t, None) for i, t in enumerate([*titles, *titles])])
    found = collect(near_titles.near_equal_titles(movies))
    assert sorted(found) == sorted(want)
    assert ("quiet harbor (1994)", "quite harbor (1994)", 2) in found


def test_titles_are_not_sent_whole_to_every_task(spark):
    movies = movies_frame(spark, [("1", "Quiet Harbor (1994)", None)])
    plan = near_titles.near_equal_titles(movies)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_equal_times_do_not_count_for_each_other(spark):
    rows = [("1", "7", "4", "100"), ("1", "7", "4", "100"), ("2", " 07", "1.0", "101"), ("3", "7", "5", "86400"), ("4", "7", "x", "5"), ("5", "8", "2", "-1")]
    found = normalise(collect(activity.ratings_against_average(ratings_frame(spark, rows))))
    assert found == normalise([
        (1, 7, 4.0, 100, 0, None), (1, 7, 4.0, 100, 0, None), (2, 7, 1.0, 101, 2, 4.0), (3, 7, 5.0, 86400, 3, 3.0), (5, 8, 2.0, -1, 0, None),
    ])


def test_sessions_end_after_a_day_without_ratings(spark):
    day = 86_400
    rows = [("1", "7", "4", str(10 + day * k)) for k in range(3)]  # a chain, each just in reach
    rows += [("1", "8", "1", str(11 + day * 3)), ("1", "8", "1", str(11 + day * 3)), ("2", "7", "5", "-5"), ("2", "9", "3", "5"), ("2", "9", "3", str(10**15))]
    found = normalise(collect(activity.rating_sessions(ratings_frame(spark, rows))))
    assert found == normalise([
        (1, 10, 10 + 2 * day, 3, 1, 4.0), (1, 11 + 3 * day, 11 + 3 * day, 2, 1, 1.0), (2, -5, 5, 2, 2, 4.0),
    ])


def test_sessions_shuffle_the_ratings_once(spark):
    rows = ratings_frame(spark, [("1", "7", "4", "10")])
    assert plan_for_large_tables(spark, lambda: activity.rating_sessions(rows)).count("Exchange") == 1


def test_genre_profile_does_not_sort_ratings_by_film(spark):
    ratings, movies = ratings_frame(spark, [("1", "7", "4", "10")]), movies_frame(spark, [("7", "A", "Drama")])
    plan = plan_for_large_tables(spark, lambda: activity.user_genre_profile(movies, ratings))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_reach_of_genres_and_years(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    got = {(r["level"], r["genre"], r["year"]): r["raters"] for r in runs.raters_by_genre_and_year(spark, tables).collect()}
    exact = {tuple(r[:3]): r[3] for r in reference_rows(tables, reach.RATERS_REFERENCE_SQL)}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= (5 if n < 100 else 0.05 * n) for k, n in exact.items())
