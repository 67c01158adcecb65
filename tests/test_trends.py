"""Floods of ratings and the streaming board of trending films, on made-up ratings."""

from __future__ import annotations

import datetime
import math
import os
import random

import numpy as np

from marquee.operators import floods
from marquee.plans import runs
from marquee.streaming import ratings as streams
from marquee.streaming import trending
from tests.helpers import collect, normalise, ratings_frame, reference_rows

DAY = 86_400
MONDAY = 4 * DAY  # 1970-01-05


def least_cost(counts: list[int]) -> float:
    """The least total cost over all ways to cut the days, tried in full."""
    best = [0.0]
    for k in range(1, len(counts) + 1):
        options = []
        for j in range(k):
            n, d = sum(counts[j:k]), k - j
            options.append(best[j] + 30 + (2 * n * math.log(d / n) if n else 0))
        best.append(min(options))
    return best[-1]


def test_cuts_cost_least():
    rng = random.Random(3)
    for _ in range(60):
        counts = [rng.choice([0, 0, 1, 2]) for _ in range(rng.randint(1, 60))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(counts))
            counts[at : at + 3] = [rng.randint(5, 40)] * len(counts[at : at + 3])
        counts = [1, *counts, 1]
        days = np.flatnonzero(counts)
        periods = floods.best_cuts(days + 700, np.array(counts)[days])
        assert [p[0] for p in periods[1:]] == [p[1] + 1 for p in periods[:-1]]
        assert (periods[0][0], periods[-1][1]) == (700, 699 + len(counts))
        assert [p[2] for p in periods] == [sum(counts[a - 700 : b - 699]) for a, b, _ in periods]
        cost = sum(30 + (2 * n * math.log((b - a + 1) / n) if n else 0) for a, b, n in periods)
        assert abs(cost - least_cost(counts)) < 1e-6


def test_long_histories_keep_few_starts(monkeypatch):
    """A steady film, whose starts all cost about the same, with three times the days."""
    tried, argmin = [], np.argmin
    monkeypatch.setattr(np, "argmin", lambda costs, *args, **kwargs: tried.append(np.size(costs)) or argmin(costs, *args, **kwargs))
    work, rng = [], np.random.default_rng(4)
    for days in (1000, 3000):
        tried.clear()
        assert len(floods.best_cuts(np.arange(days), rng.poisson(20, days) + 1)) == 1
        work.append(sum(tried))
    assert work[1] < 4 * work[0] and work[1] < 40 * 3000


def test_films_are_cut_alike_side_by_side(spark):
    rng = random.Random(6)
    rows = [(str(k), str(film), "4", str(DAY * rng.choice([k % 90, 40]))) for film in range(12) for k in range(film * 12 + 1)]
    ratings = ratings_frame(spark, rows)
    found = normalise(collect(floods.rating_floods(ratings)))
    assert found == normalise(collect(floods.rating_floods(ratings.coalesce(1), rows_at_once=5)))
    want = []
    for film in range(12):
        days, counts = np.unique([int(t) // DAY for _, m, _, t in rows if int(m) == film], return_counts=True)
        want += [(film, a, n) for a, _, n in floods.best_cuts(days, counts)]
    first = datetime.date(1970, 1, 1)
    assert normalise((m, first + datetime.timedelta(int(a)), n) for m, a, n in want) == normalise((r[0], r[1], r[3]) for r in collect(floods.rating_floods(ratings)))


def test_a_flood_stands_out(spark):
    steady = [("1", "5", "3", str(DAY * 10 * k)) for k in range(60)]
    flood = [(str(k), "7", "5", str(DAY * 300 + k)) for k in range(80)]
    rows = [*steady, *[(u, "07", s, t) for u, _, s, t in steady], *flood, ("1", "7", "bad", "9"), ("1", "7", "4", str(10**15))]
    found = {(r["movie_id"], r["first_day"]): r for r in floods.rating_floods(ratings_frame(spark, rows)).collect()}
    assert [k[0] for k in found].count(5) == 1
    day = datetime.date(1970, 1, 1) + datetime.timedelta(300)
    assert found[7, day]["last_day"] == day and found[7, day]["per_day"] == 81.0


def test_late_ratings_correct_published_weeks(spark, scratch):
    """Files arrive one at a time, with a restart before each."""
    week = lambda movie, number, n: [("1", movie, "4.0", str(MONDAY + 7 * DAY * number + i)) for i in range(n)]
    deliveries = [
        week("7", 0, 10) + week("8", 0, 9),
        week("7", 1, 20) + week("8", 2, 12),
        week("8", 0, 1) + week("7", 0, 1) + [("1", "7", "x", str(MONDAY)), ("1", None, "4", str(MONDAY))],  # late
    ]
    target = streams.StreamTarget(table=f"{scratch}/table", checkpoint=f"{scratch}/checkpoint", compact_every=2)
    boards = []
    for rows in deliveries:
        ratings_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/ratings")
        trending.start_trending(streams.read_ratings_stream(spark, f"{scratch}/ratings"), target).awaitTermination()
        boards.append(sorted((str(r[0]), *r[1:]) for r in collect(trending.stored_trending(spark, target))))
    first, second, third = (str(datetime.date(1970, 1, 5) + datetime.timedelta(7 * k)) for k in range(3))
    assert boards[0] == [(first, 7, 10, 0)]
    assert boards[1] == [(first, 7, 10, 0), (second, 7, 20, 10), (third, 8, 12, 0)]
    assert boards[2] == [(first, 7, 11, 0), (first, 8, 10, 0), (third, 8, 12, 0)]
    corrected = sorted((str(r["week"]), r["batch"]) for r in trending.corrected_weeks(spark, target).collect())
    assert corrected == [(first, 2), (second, 2)]


def test_board_matches_reference(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_dir, scale)
        found = normalise(collect(runs.streaming_trending_films(spark, tables)))
        assert found and found == normalise(reference_rows(tables, trending.TRENDING_FILMS_REFERENCE_SQL))
