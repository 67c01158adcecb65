"""Recommendations: for every user, the films they have not rated that the
bias rating model scores highest.

Under the bias model a user's score for a film is mean + user_bias +
film_bias, so every user orders films the same way, by film bias (ties by
film id). A user's recommendations are therefore the first k films of one
global order that the user has not rated, and they lie within the first
k + r positions of that order, r being the number of films the user rated.

The plan uses that bound instead of scoring every user against every film:

1. catalogue films are numbered in the global order (see
   :func:`marquee.operators.ranking.global_positions`);
2. each user gets candidate positions 1 .. k + r, generated in chunks of
   fixed size that are spread over tasks, so a user with millions of ratings
   does not land in one task;
3. positions the user rated are removed (an anti-join on user and position);
4. the first k remaining positions per user are kept (a per-user top-k that
   runs partially in every task) and mapped back to films.

Candidates number k per user plus one per rated film: linear in the data,
exact, and with no cap on how many films a user may have rated. Nearly all users
take the same few positions, so the first ``head`` positions are broadcast for
everyone; only recommendations beyond them are shuffled. One very active user
therefore changes nothing for the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.rating_model import SCALE_MAX, SCALE_MIN, BiasModel
from marquee.operators.ranking import global_positions, top_n_per_group

CHUNK = 4096


def recommend_unrated(
    model: BiasModel,
    films: DataFrame,
    rated: DataFrame,
    k: int = 10,
    head: int = 100_000,
    chunk: int = CHUNK,
    users: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` unrated films per user.

    ``films``: candidate film ids (column movie_id); ``rated``: user_id,
    movie_id pairs the users have rated. Every user in ``model.users``, ``rated``
    and ``users`` (column user_id) gets up to ``k`` rows: user_id, rank (1..k),
    movie_id, score. A user the model doesn't know has no bias of their own.
    Scores are clipped to the rating scale; ranks follow the unclipped values.
    Candidate positions are generated in runs of ``chunk`` per task.
    """
    candidates = films.select("movie_id").distinct().join(model.films, "movie_id", "left").select(
        "movie_id", F.coalesce("film_bias", F.lit(0.0)).alias("film_bias")
    )
    positions = global_positions(
        candidates, [F.col("film_bias").desc(), F.col("movie_id").asc()]
    )
    # Hashing the films spares sorting the ratings, of which one film can hold a large share.
    rated_positions = (
        rated.select("user_id", "movie_id")
        .distinct()
        .join(positions.select("movie_id", "position").hint("shuffle_hash"), "movie_id")
        .select("user_id", "position")
    )
    everyone = model.users.select("user_id").union(rated.select("user_id"))
    if users is not None:
        everyone = everyone.union(users.select("user_id"))
    depth = (
        everyone.where(F.col("user_id").isNotNull()).distinct()
        .join(rated_positions.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated")), "user_id", "left")
        .select("user_id", (F.lit(k) + F.coalesce("rated", F.lit(0))).alias("depth"))
    )
    chunks = depth.select(
        "user_id", "depth", F.explode(F.sequence(F.lit(0), F.floor((F.col("depth") - 1) / chunk))).alias("chunk")
    ).repartition("user_id", "chunk")
    wanted = chunks.select(
        "user_id",
        F.explode(
            F.sequence(
                F.col("chunk") * chunk + 1,
                F.least(F.col("depth"), (F.col("chunk") + 1) * chunk).cast("bigint"),
            )
        ).alias("position"),
    )
    unrated = wanted.join(rated_positions, ["user_id", "position"], "left_anti")
    best = top_n_per_group(unrated, ["user_id"], [F.col("position").asc()], n=k, rank_col="rank")

    placed = positions.select("position", "movie_id", "film_bias")
    near = best.where(F.col("position") <= head).join(
        F.broadcast(placed.where(F.col("position") <= head)), "position"
    )
    far = best.where(F.col("position") > head).join(placed.where(F.col("position") > head), "position")
    scored = near.union(far).join(model.users, "user_id", "left")
    raw = F.lit(model.mean) + F.coalesce("user_bias", F.lit(0.0)) + F.col("film_bias")
    return scored.select(
        "user_id", "rank", "movie_id", F.least(F.greatest(raw, F.lit(SCALE_MIN)), F.lit(SCALE_MAX)).alias("score")
    )
