"""Periods of steady pace in each film's rating history.

A film's days are cut so that the total cost of its periods is least. A period costs a
fixed amount, which keeps periods few, plus how badly one pace fits its days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import float32, int32, int64
from marquee.operators.activity import FIRST_SECOND, LAST_SECOND

PERIOD_COST = 30.0
ROWS_AT_ONCE = 2_000_000  # rated days that a task holds, unless one film has more
CELLS_AT_ONCE = 3_000_000  # borders times films that are worked on side by side


@np.errstate(divide="ignore", invalid="ignore")  # starts given up cost infinitely much
def least_cuts(at: np.ndarray, before: np.ndarray, lengths: np.ndarray, period_cost: float) -> np.ndarray:
    """For each border (row) of each film (column), the border where the last period before
    it starts in the cheapest cut. ``at`` is the border's day, ``before`` the number of ratings
    before it; films stand in falling order of ``lengths``, their numbers of borders.

    The cost of n ratings in d days is the least value of 2 * (pace * d - n * (1 + ln(pace))) over
    all paces. So a start matters only while there is a pace at which no other start is better.
    Later starts are better outside a range of paces (low to high), earlier ones inside another
    (under to over). Starts without a pace left are given up; about ten remain at any time,
    however long a film's history is.
    """
    came = np.zeros(at.shape, np.int32)
    # Open starts by film: day, ratings before, cost so far, border and the four paces (as logarithms).
    starts = np.full((8, 32, at.shape[1]), np.inf)
    starts[:, 0] = np.stack([at[0], before[0], *np.zeros((2, at.shape[1])), *np.full((4, at.shape[1]), np.inf)])
    starts[4, 0] = -np.inf
    used, enough = 1, 16
    for k in range(1, len(at)):
        films = int(np.searchsorted(-lengths, -k))  # those with more than k borders
        day, rated, so_far, border, low, high, under, over = starts[:, :used, :films]
        d, n = at[k, :films] - day, before[k, :films] - rated
        pace = np.log(np.maximum(n, 1) / d)
        costs = so_far - 2 * n * pace
        best = np.argmin(costs, axis=0), np.arange(films)
        least = costs[best] + period_cost
        came[k, :films] = border[best]
        # A start is better than this border between two paces. The outer bounds of both narrow
        # the start's own range; the inner bounds, joined where they meet, are closed to the border.
        slack, some = least - costs, n > 0
        x = np.maximum(slack, 0) / (2 * np.maximum(n, 1))
        root, only = np.sqrt(2 * x), np.log(np.maximum(slack, 0) / (2 * d))
        np.minimum(high, np.where(some, pace + np.log1p(x + root), only), out=high)
        np.maximum(low, np.where(some, pace - (x + np.sqrt(x * (x + 8))) / 2, -np.inf), out=low)
        since, until = np.where(some, pace - root, -np.inf), np.where(some, pace - x / 3 + np.sqrt(x * (x / 9 + 2)), only)
        below, above = since[best], until[best]
        for _ in range(2):
            meets = (slack >= 0) & (since <= above) & (until >= below)
            below, above = np.min(since, axis=0, where=meets, initial=np.inf), np.max(until, axis=0, where=meets, initial=-np.inf)
        if used >= enough:
            open_ = (slack >= 0) & (low <= high) & ((low < under) | (high > over))
            so_far[~open_] = np.inf
            used = max(int(open_.sum(axis=0).max()), 1)
            first = np.argsort(~open_, axis=0, kind="stable")[:used]
            starts[:, :used, :films] = np.take_along_axis(starts[:, : len(open_), :films], first[None], axis=1)
            enough = used + 8
            if enough >= starts.shape[1]:
                starts = np.concatenate([starts, np.full_like(starts, np.inf)], axis=1)
        unbounded = np.full(films, np.inf)
        starts[:, used, :films] = at[k, :films], before[k, :films], least, np.full(films, k), -unbounded, unbounded, below, above
        used += 1
    return came


def periods_of_films(films: np.ndarray, days: np.ndarray, ratings: np.ndarray, period_cost: float = PERIOD_COST) -> pd.DataFrame:
    """movie_id, first and last day and ratings of the periods with the least total cost; the
    rows are the rated days of films, in order of film and day.

    Moving a cut across days without ratings costs least at one end of them, so cuts are tried
    only beside rated days. Films of similar length are worked on side by side.
    """
    found = [np.zeros((4, 0), np.int64)]
    new_film = np.concatenate([[True], films[1:] != films[:-1]])
    gap = np.concatenate([new_film[1:] | (days[1:] != days[:-1] + 1), [True]])  # no ratings on the next day
    row = np.repeat(np.arange(len(days)), 1 + gap)
    after = np.concatenate([[False], row[1:] == row[:-1]])  # the border after the day, not before it
    borders, before = days[row] + after, (np.cumsum(ratings) - ratings)[row] + ratings[row] * after
    begins = np.flatnonzero(new_film[row] & ~after)
    lengths = np.diff(np.append(begins, len(row)))
    order = np.argsort(-lengths, kind="stable")
    while len(order):
        longest = lengths[order[0]]
        similar = int(np.searchsorted(-lengths[order], -(longest // 8), side="right"))
        now, order = np.split(order, [min(similar, max(CELLS_AT_ONCE // longest, 1))])
        own = begins[now]
        cells = own + np.minimum(np.arange(longest)[:, None], lengths[now] - 1)
        came = least_cuts(borders[cells].astype(float), (before[cells] - before[own]).astype(float), lengths[now], period_cost)
        column, end = np.arange(len(now)), lengths[now] - 1
        while len(column):
            start = came[end, column]
            a, b = own[column] + start, own[column] + end
            found.append(np.stack([films[row[a]], borders[a], borders[b] - 1, before[b] - before[a]]))
            column, end = column[start > 0], start[start > 0]
    return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["movie_id", "first", "last", "ratings"])


def best_cuts(days: np.ndarray, ratings: np.ndarray, period_cost: float = PERIOD_COST) -> list[tuple[int, int, int]]:
    """(first day, last day, ratings) of one film's periods in order; ``days`` are its rated
    days in order."""
    found = periods_of_films(np.zeros(len(days), np.int64), days, ratings, period_cost).sort_values("first")
    return list(found[["first", "last", "ratings"]].itertuples(index=False, name=None))


def rating_floods(ratings_raw: DataFrame, period_cost: float = PERIOD_COST, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Each film's periods with their first and last day (UTC), ratings and ratings per day.

    Ratings are counted per film and day before they are dealt out by film, so a film brings
    at most one row for each day, however many ratings it has.
    """
    day = F.floor(F.col("at") / 86_400).cast("long")
    daily = (
        ratings_raw.select(int32("movieId").alias("movie_id"), float32("rating").alias("rating"), int64("timestamp").alias("at"))
        .where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("at").between(FIRST_SECOND, LAST_SECOND))
        .groupBy("movie_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("ratings"))
    )

    def periods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= rows_at_once and batch["movie_id"].iloc[-1] != held[0]["movie_id"].iloc[0]:
                whole = pd.concat(held)
                last = whole["movie_id"].to_numpy() == whole["movie_id"].iloc[-1]  # its days may go on in the next batch
                held, rows = [whole[last]], int(last.sum())
                yield periods_of_films(*(whole[c].to_numpy()[~last] for c in whole.columns), period_cost)
        if rows:
            whole = pd.concat(held)
            yield periods_of_films(*(whole[c].to_numpy() for c in whole.columns), period_cost)

    as_date = lambda c: F.date_from_unix_date(F.col(c).cast("int"))
    by_film = daily.repartition("movie_id").sortWithinPartitions("movie_id", "day")
    return by_film.mapInPandas(periods, "movie_id int, first long, last long, ratings long").select(
        "movie_id", as_date("first").alias("first_day"), as_date("last").alias("last_day"), "ratings",
        (F.col("ratings") / (F.col("last") - F.col("first") + 1)).alias("per_day"),
    )
