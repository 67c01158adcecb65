"""How far each user's scores agree with those of other well-agreeing users.

Film levels and user weights are worked out in turn until the weights settle. The ratings
are dealt out by user once, in large parts that stay where they are. A round sends each
part the levels of its films and gets back one sum for each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from marquee.operators.stats import valid_ratings
from marquee.sources.storage import stored

PRIOR = 5  # ratings with an error of 1 that every user starts with
SETTLED = 1e-6
PART_RATINGS = 4_000_000
LEAST_PARTS = 12

ARRAYS = {"users": "<i8", "films": "<i4", "user_at": "<i4", "film_at": "<i4", "score": "<f4", "n": "<i8"}
PART = "part int, " + ", ".join(f"{name} binary" for name in ARRAYS)
LEVELS = "movie_id int, parts array<int>, level double, before double, change double"


def packed(ratings: pa.Table) -> pa.Table:
    """All ratings of some users as one row of arrays; user_at and film_at are places in users and films."""
    users, user_at = np.unique(ratings.column("user_id").to_numpy(), return_inverse=True)
    films, film_at = np.unique(ratings.column("movie_id").to_numpy(), return_inverse=True)
    arrays = (users, films, user_at, film_at, ratings.column("rating").to_numpy(), ratings.column("n").to_numpy())
    values = {name: pa.array([x.astype(kind).tobytes()], pa.binary()) for (name, kind), x in zip(ARRAYS.items(), arrays, strict=True)}
    return pa.table({"part": ratings.column("part")[:1], **values})


def unpacked(part: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(part.column(name)[0].as_buffer(), kind) for name, kind in ARRAYS.items()]


def weights(part: list[np.ndarray], level: np.ndarray) -> np.ndarray:
    """The users' weights, given the levels of the part's films."""
    users, _, user_at, film_at, score, n = part
    error = np.bincount(user_at, n * (score - level[film_at]) ** 2, len(users))
    return (PRIOR + np.bincount(user_at, n, len(users))) / (PRIOR + error)


def film_sums(rows: pa.Table, levels: pa.Table) -> pa.Table:
    """What a part adds to the next level of each of its films, and how far its weights changed."""
    part = unpacked(rows)
    users, films, user_at, film_at, score, n = part
    weight, change, level = np.ones(len(users)), np.inf, np.full(len(films), np.nan)
    if levels.num_rows:
        order = np.argsort(levels.column("movie_id").to_numpy())
        level, before = (levels.column(c).to_numpy()[order] for c in ("level", "before"))
        last = weight if np.isnan(before[0]) else weights(part, before)
        weight = weights(part, level)
        change = np.abs(weight - last).max()
    share = weight[user_at] * n
    return pa.table({
        "part": pa.array(np.full(len(films), rows.column("part")[0].as_py(), np.int32)),
        "movie_id": films,
        "scores": np.bincount(film_at, share * score, len(films)),
        "weights": np.bincount(film_at, share, len(films)),
        "level": level,
        "change": np.full(len(films), change),
    })


def user_weights(rows: pa.Table, levels: pa.Table) -> pa.Table:
    part = unpacked(rows)
    level = levels.column("level").to_numpy()[np.argsort(levels.column("movie_id").to_numpy())]
    ratings = np.bincount(part[2], part[5], len(part[0])).astype(np.int64)
    return pa.table({"user_id": part[0], "ratings": ratings, "weight": weights(part, level)})


def rating_parts(ratings_raw: DataFrame) -> DataFrame:
    """The valid ratings in parts of whole users, kept on the executors' disks."""
    counted = stored(
        valid_ratings(ratings_raw, require_time=False).groupBy("user_id", "movie_id", "rating").agg(F.count(F.lit(1)).alias("n")),
        "reliable_raters",
    )
    parts = max(LEAST_PARTS, -(-counted.count() // PART_RATINGS))
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")
    rows = counted.withColumn("part", part).groupBy("part").applyInArrow(packed, PART)
    kept = rows.repartition(3 * parts, "part").persist(StorageLevel.DISK_ONLY)
    kept.count()  # only parts that are already in place are used without another shuffle
    return kept


def with_levels(parts: DataFrame, levels: DataFrame) -> PandasCogroupedOps:
    """Each part beside the levels of its films."""
    sent = levels.select(F.explode("parts").alias("part"), "movie_id", "level", "before")
    return parts.groupBy("part").cogroup(sent.groupBy("part"))


def next_levels(parts: DataFrame, levels: DataFrame) -> DataFrame:
    """The films' levels by the weights that follow from ``levels``; without any, all weights are 1.

    parts: where the film has ratings; before: its last level; change: the greatest change
    of a weight in those parts.
    """
    sums = with_levels(parts, levels).applyInArrow(
        film_sums, "part int, movie_id int, scores double, weights double, level double, change double"
    )
    return sums.groupBy("movie_id").agg(
        F.collect_list("part").alias("parts"),
        (F.sum("scores") / F.sum("weights")).alias("level"),
        F.first("level").alias("before"),
        F.max("change").alias("change"),
    )


def reliable_raters(ratings_raw: DataFrame, settled: float = SETTLED, most_rounds: int = 1000) -> DataFrame:
    """user_id, ratings and weight of every user with a valid rating.

    A film's level is the mean of its scores, weighted by user; a user's weight is (PRIOR + n) /
    (PRIOR + s), with n ratings and the sum s of their squared distances from the levels.
    Users start with weight 1, and rounds end once no weight changes by more than ``settled``.
    """
    parts = rating_parts(ratings_raw)
    try:
        levels = stored(next_levels(parts, ratings_raw.sparkSession.createDataFrame([], LEVELS)), "reliable_raters")
        for _ in range(most_rounds):
            following = stored(next_levels(parts, levels), "reliable_raters")
            if (following.agg(F.max("change")).first()[0] or 0.0) <= settled:
                found = with_levels(parts, levels).applyInArrow(user_weights, "user_id long, ratings long, weight double")
                return stored(found, "reliable_raters")
            levels = following
    finally:
        parts.unpersist()
    raise RuntimeError(f"weights still change by more than {settled} after {most_rounds} rounds")
