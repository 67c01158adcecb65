"""Typing the deliveries and aggregating ratings per film.

The aggregations group on the film id and compute every figure in one pass.
Spark aggregates partially inside each task before the shuffle, so a film that
receives a large share of all ratings is reduced to one row per task before any
data moves; the shuffle carries at most one row per film and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import float32, float64, int32, int64, on_half_star_scale
from marquee.functions.parsing import (
    reference_float32,
    reference_float64,
    reference_int32,
    reference_int64,
    reference_on_half_star_scale,
)


def typed_movies(movies_raw: DataFrame) -> DataFrame:
    """The catalogue with movieId as a 32-bit integer (NULL if unreadable);
    title and genres unchanged, every row kept."""
    return movies_raw.select(int32("movieId").alias("movieId"), "title", "genres")


def typed_ratings(ratings_raw: DataFrame) -> DataFrame:
    """Ratings with movieId as int and rating as 32-bit float, unreadable text
    becoming NULL; userId and timestamp unchanged, every row kept."""
    return ratings_raw.select(
        "userId",
        int32("movieId").alias("movieId"),
        float32("rating").alias("rating"),
        "timestamp",
    )


def rating_stats(ratings_raw: DataFrame) -> DataFrame:
    """Count and mean of the readable ratings of each integer film id.

    Every row counts, repeats included. NULL ids form one group. The mean is
    taken over the 32-bit values and returned as double; it is NULL when no
    rating of the film reads.
    """
    typed = ratings_raw.select(int32("movieId").alias("movieId"), float32("rating").alias("rating"))
    return typed.groupBy("movieId").agg(
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("rating_avg"),
    )


def rating_sums(ratings_raw: DataFrame, key: str = "movieId") -> DataFrame:
    """Mergeable per-film figures: count and sum of the readable ratings.

    Unlike a mean, counts and sums of two deliveries add up, which is what the
    refresh jobs store. ``rating_sum`` is NULL when the count is 0.
    """
    typed = ratings_raw.select(
        int32("movieId").alias(key), float32("rating").cast("double").alias("rating")
    )
    return typed.groupBy(key).agg(
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )


def merge_sums(*sums: DataFrame, key: str = "movieId") -> DataFrame:
    """Add up several tables of :func:`rating_sums` figures per film."""
    combined = sums[0]
    for other in sums[1:]:
        combined = combined.unionByName(other)
    return combined.groupBy(key).agg(
        F.sum("rating_count").alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def stats_from_sums(sums: DataFrame, key: str = "movieId") -> DataFrame:
    """Count and mean (NULL when the count is 0) from stored counts and sums."""
    return sums.select(
        key,
        F.col("rating_count").cast("bigint").alias("rating_count"),
        F.when(F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count"))
        .cast("double")
        .alias("rating_avg"),
    )


def rating_stats_raw_key(ratings_raw: DataFrame) -> DataFrame:
    """The untyped figures: grouped on the exact id text, counting every
    non-NULL rating text (junk included) and averaging those that read as
    64-bit floats."""
    return ratings_raw.groupBy("movieId").agg(
        F.count("rating").alias("rating_count"),
        F.avg(float64("rating")).alias("rating_avg"),
    )


def valid_ratings(ratings_raw: DataFrame, require_time: bool = True) -> DataFrame:
    """Ratings whose user, film, score and (with ``require_time``) time all
    read, with the score on the half-star scale: user_id bigint, movie_id int,
    rating float, rated_at bigint."""
    typed = ratings_raw.select(
        int64("userId").alias("user_id"),
        int32("movieId").alias("movie_id"),
        float32("rating").alias("rating"),
        int64("timestamp").alias("rated_at"),
    )
    valid = (
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & on_half_star_scale("rating")
    )
    if require_time:
        valid = valid & F.col("rated_at").isNotNull()
    return typed.where(valid)


# ---------------------------------------------------------------------------
# Reference statements (DuckDB) over movies_raw and ratings_raw
# ---------------------------------------------------------------------------

MOVIES_TYPED_REFERENCE_SQL = f"""
SELECT {reference_int32('"movieId"')} AS "movieId", title, genres FROM movies_raw
"""

RATINGS_TYPED_REFERENCE_SQL = f"""
SELECT "userId", {reference_int32('"movieId"')} AS "movieId",
       {reference_float32("rating")} AS rating, "timestamp"
FROM ratings_raw
"""

def valid_ratings_reference_sql(source: str, require_time: bool = True) -> str:
    """The rows of ``valid_ratings`` over the ratings relation ``source``."""
    return f"""
  SELECT * FROM (
    SELECT {reference_int64('"userId"')} AS user_id, {reference_int32('"movieId"')} AS movie_id,
           {reference_float32("rating")} AS rating, {reference_int64('"timestamp"')} AS rated_at
    FROM {source}
  ) WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {reference_on_half_star_scale("rating")}
      {"AND rated_at IS NOT NULL" if require_time else ""}
"""


def rating_stats_reference_sql(source: str) -> str:
    """Per integer film id over the ratings relation ``source``: readable
    ratings and their mean."""
    return f"""
SELECT {reference_int32('"movieId"')} AS "movieId",
       count({reference_float32("rating")}) AS rating_count,
       avg(CAST({reference_float32("rating")} AS DOUBLE)) AS rating_avg
FROM {source}
GROUP BY 1
"""


RATING_STATS_REFERENCE_SQL = rating_stats_reference_sql("ratings_raw")

RATING_STATS_RAW_KEY_REFERENCE_SQL = f"""
SELECT "movieId", count(rating) AS rating_count,
       avg({reference_float64("rating")}) AS rating_avg
FROM ratings_raw
GROUP BY 1
"""
