"""Sets of films that many of the same users like.

Sets grow one film at a time, from the film with the fewest fans to the one with the most.
A set can only qualify if all its subsets do, so each round looks only at films that may
follow a set found in the round before.

A row holds a set that one user likes whole and a list of the films that may follow it. These
rows are shuffled by set and counted where they arrive, so the far more numerous longer sets
are never shuffled one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.stats import valid_ratings
from marquee.sources.storage import stored

LEAST_ID = -(2**31)
LEAST_TASKS = 32
TASK_PAIRS = 20_000_000  # pairs of films in users' lists that one task looks at
BATCH_PAIRS = 1_000_000  # pairs that a task holds at once, or those of a single film


def film_code(fans: Column, movie_id: Column) -> Column:
    """A film as one number that sorts by its fans, then by its id."""
    return F.shiftleft(fans, 32) + (movie_id.cast("long") - LEAST_ID)


def fans_of(code: Column) -> Column:
    return F.shiftright(code, 32)


def movie_id_of(code: Column) -> Column:
    return (code.bitwiseAND(F.lit(2**32 - 1)) + LEAST_ID).cast("int")


def followed(least_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that splits each row's list into its films, each with the later ones of
    the list. Films with so many more fans that they can't share enough of them are left out."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("next")
            codes, bounds = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            fans = codes >> 32
            ends = np.empty(len(codes), np.int64)
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                own = fans[start:end]
                ends[start:end] = start + np.searchsorted(own * least_share, own, "right")
            counts = ends - np.arange(len(codes)) - 1
            films = np.flatnonzero(counts > 0)
            rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
            total = np.cumsum(counts[films])
            first = 0
            while first < len(films):
                before = total[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(total, before + BATCH_PAIRS, "right")))
                piece = films[first:last]
                n = counts[piece]
                offsets = np.concatenate([[0], np.cumsum(n)])
                later = codes[np.arange(offsets[-1]) + np.repeat(piece + 1 - offsets[:-1], n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("films").take(pa.array(rows[piece])), pa.array(codes[piece]), pa.ListArray.from_arrays(offsets.astype("i4"), later)],
                    ["films", "film", "next"],
                )
                first = last

    return follow


def films_liked_together(
    ratings_raw: DataFrame, least_users: int = 20, least_share: float = 0.2, liked_from: float = 4.0
) -> DataFrame:
    """All sets of two or more films that at least ``least_users`` users like, and at least
    ``least_share`` of those who like the set's most-liked film.

    films holds the ids in rising order, users the number of users who like them all.
    """
    likes = stored(
        valid_ratings(ratings_raw, require_time=False).where(F.col("rating") >= liked_from).select("user_id", "movie_id").distinct(),
        "films_liked_together",
    )
    fans = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= least_users)
    members = stored(
        likes.join(fans, "movie_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(film_code(F.col("fans"), F.col("movie_id")))).alias("next"))
        .select(F.array().cast("array<bigint>").alias("films"), "next"),
        "films_liked_together",
    )
    found: list[DataFrame] = []
    while True:
        size = F.size("next").cast("long")
        pairs = members.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
        tasks = max(LEAST_TASKS, int(pairs // TASK_PAIRS))
        longer = (
            members.repartition(tasks)
            .mapInArrow(followed(least_share), "films array<bigint>, film long, next array<bigint>")
            .select(F.concat("films", F.array("film")).alias("films"), "next")
        )
        sets = stored(
            longer.repartition(tasks, "films")
            .select("films", F.explode("next").alias("last"))
            .groupBy("films", "last")
            .agg(F.count(F.lit(1)).alias("users"))
            .where((F.col("users") >= least_users) & (F.col("users") >= least_share * fans_of(F.col("last")))),
            "films_liked_together",
        )
        found.append(sets.select(F.sort_array(F.transform(F.concat("films", F.array("last")), movie_id_of)).alias("films"), "users"))
        if sets.isEmpty():
            break
        follow = sets.groupBy("films").agg(F.collect_list("last").alias("follow"))
        members = stored(
            longer.join(follow, "films").select("films", F.array_intersect("next", "follow").alias("next")).where(F.size("next") > 1),
            "films_liked_together",
        )
    result = found[0]
    for larger in found[1:]:
        result = result.union(larger)
    return result
