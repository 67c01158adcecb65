"""Bounded-memory and cheap answers to counting questions over ratings.

* distinct raters per film: HyperLogLog++ sketches merged per film
  (``approx_count_distinct``), a few kilobytes per film whatever the number of
  ratings;
* median score per genre: ratings are first reduced to a histogram of
  (film, score) counts, the histogram - not the ratings - is paired with the
  catalogue's genre rows, and the median is read off cumulative counts per
  genre. The result is the exact lower median, at a cost that grows with the
  number of distinct scores rather than with the number of pairings;
* most-rated films: exact per-film counts (one row per film after partial
  aggregation) and a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import float32, genre_pieces, int32
from marquee.functions.parsing import reference_float32, reference_int32
from marquee.operators.ranking import ordered_head


def _readable(ratings_raw: DataFrame) -> DataFrame:
    return ratings_raw.select(
        int32("movieId").alias("movie_id"), "userId", float32("rating").alias("score")
    ).where(F.col("movie_id").isNotNull() & F.col("score").isNotNull())


def distinct_raters(ratings_raw: DataFrame, log_size: int = 12) -> DataFrame:
    """Estimated number of distinct user id texts per film, over rows with a
    readable film id and score. The sketch starts as a short list and grows to at
    most 2^``log_size`` registers, so films with few raters cost little; 12 gives a
    relative standard deviation of about 1.6%."""
    return _readable(ratings_raw).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(log_size))).alias("raters")
    )


def median_score_by_genre(movies_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Per genre piece: the number of (catalogue genre row, rating) pairings of
    the same integer film id, and the lower median of their scores (the score
    at position ceil(n/2) in ascending order). NaN scores are left out."""
    histogram = (
        _readable(ratings_raw)
        .where(~F.isnan("score"))
        .groupBy("movie_id", "score")
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    genre_rows = (
        movies_raw.select(int32("movieId").alias("movie_id"), F.explode(genre_pieces("genres")).alias("genre"))
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "genre")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    weighted = (
        genre_rows.join(histogram, "movie_id")
        .groupBy("genre", "score")
        .agg(F.sum(F.col("copies") * F.col("ratings")).alias("weight"))
    )
    running = Window.partitionBy("genre").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = weighted.select(
        "genre",
        "score",
        F.sum("weight").over(running).alias("through"),
        F.sum("weight").over(Window.partitionBy("genre")).alias("n"),
    )
    return cumulative.groupBy("genre").agg(
        F.max("n").cast("bigint").alias("n"),
        F.min(F.when(F.col("through") >= F.ceil(F.col("n") / 2), F.col("score"))).alias("median"),
    )


def most_rated(ratings_raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` films with the most readable ratings, with their counts."""
    counts = _readable(ratings_raw).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    return ordered_head(counts, [F.col("ratings").desc(), F.col("movie_id").asc()], k)


# ---------------------------------------------------------------------------
# Reference statements (DuckDB), exact
# ---------------------------------------------------------------------------

MEDIAN_SCORE_BY_GENRE_REFERENCE_SQL = f"""
WITH g AS (SELECT {reference_int32('"movieId"')} AS movie_id,
                  unnest(string_split(genres, '|')) AS genre FROM movies_raw),
     r AS (SELECT {reference_int32('"movieId"')} AS movie_id,
                  {reference_float32("rating")} AS score FROM ratings_raw)
SELECT genre, count(*) AS n, quantile_disc(score, 0.5) AS median
FROM g JOIN r USING (movie_id)
WHERE score IS NOT NULL AND NOT isnan(score)
GROUP BY genre
"""

MOST_RATED_REFERENCE_SQL = f"""
SELECT movie_id, count(*) AS ratings
FROM (SELECT {reference_int32('"movieId"')} AS movie_id,
             {reference_float32("rating")} AS score FROM ratings_raw)
WHERE movie_id IS NOT NULL AND score IS NOT NULL
GROUP BY movie_id
ORDER BY ratings DESC, movie_id ASC
LIMIT 20
"""

EXACT_DISTINCT_RATERS_REFERENCE_SQL = f"""
SELECT movie_id, count(DISTINCT "userId") AS raters
FROM (SELECT {reference_int32('"movieId"')} AS movie_id, "userId",
             {reference_float32("rating")} AS score FROM ratings_raw)
WHERE movie_id IS NOT NULL AND score IS NOT NULL
GROUP BY movie_id
"""
