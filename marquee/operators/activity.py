"""What users watch: the monthly chart of films and each user's taste by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import float32, genre_pieces, int32, int64
from marquee.functions.parsing import (
    reference_float32,
    reference_int32,
    reference_int64,
    reference_on_half_star_scale,
)
from marquee.operators.stats import valid_ratings, valid_ratings_reference_sql

#: Seconds since 1970 at the start of year 1 and at the end of year 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def monthly_film_chart(ratings_raw: DataFrame, places: int = 10) -> DataFrame:
    """The most-rated films of each calendar month (UTC) with their place in the
    month before.

    Films with equal numbers share a place, so a month can have more than
    ``places`` rows. previous_place is null for a film without ratings in the
    month before.
    """
    readable = ratings_raw.select(
        int32("movieId").alias("movie_id"), float32("rating").alias("score"), int64("timestamp").alias("at")
    ).where(F.col("movie_id").isNotNull() & F.col("score").isNotNull() & F.col("at").between(FIRST_SECOND, LAST_SECOND))
    day = F.date_from_unix_date(F.floor(F.col("at") / 86400).cast("int"))
    counts = readable.groupBy(F.trunc(day, "month").alias("month"), "movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    place = F.rank().over(Window.partitionBy("month").orderBy(F.col("ratings").desc())).cast("long")
    # The previous row of the same film is the month before only if it is one month away.
    earlier = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return (
        counts.withColumn("place", place)
        .withColumn("previous_place", F.when(follows, F.lag("place").over(earlier)))
        .where(F.col("place") <= places)
        .select("month", "movie_id", "place", "ratings", "previous_place")
    )


def user_genre_profile(movies_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Per user and genre: number and mean of the user's scores, beside the mean of
    all their scores. A film has the genres of all its catalogue rows, each once.

    The joins hash the smaller side and never sort the ratings, so a film with a large share
    of them takes no more memory than any other.
    """
    scores = valid_ratings(ratings_raw, require_time=False).select("user_id", "movie_id", F.col("rating").cast("double").alias("score"))
    overall = scores.groupBy("user_id").agg(F.avg("score").alias("user_avg"))
    genres = (
        movies_raw.select(int32("movieId").alias("movie_id"), F.explode(genre_pieces("genres")).alias("genre"))
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.collect_set("genre").alias("genres"))
    )
    return (
        scores.join(genres.hint("shuffle_hash"), "movie_id")
        .select("user_id", F.explode("genres").alias("genre"), "score")
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("rating_avg"))
        .join(overall.hint("shuffle_hash"), "user_id")
    )


MONTHLY_FILM_CHART_REFERENCE_SQL = f"""
WITH counted AS (
  SELECT {reference_int32('"movieId"')} AS movie_id, {reference_int64('"timestamp"')} AS rated_at
  FROM ratings_raw WHERE {reference_float32("rating")} IS NOT NULL
), monthly AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS DATE) AS month,
         movie_id, count(*) AS ratings
  FROM counted WHERE movie_id IS NOT NULL AND rated_at BETWEEN {FIRST_SECOND} AND {LAST_SECOND} GROUP BY 1, 2
), placed AS (
  SELECT *, rank() OVER (PARTITION BY month ORDER BY ratings DESC) AS place FROM monthly
)
SELECT p.month, p.movie_id, p.place, p.ratings, b.place AS previous_place
FROM placed p LEFT JOIN placed b ON b.movie_id = p.movie_id AND b.month + INTERVAL 1 MONTH = p.month
WHERE p.place <= 10
"""

USER_GENRE_PROFILE_REFERENCE_SQL = f"""
WITH scores AS (
  SELECT {reference_int64('"userId"')} AS user_id, {reference_int32('"movieId"')} AS movie_id,
         CAST({reference_float32("rating")} AS DOUBLE) AS score
  FROM ratings_raw
), valid AS (
  SELECT * FROM scores
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {reference_on_half_star_scale("score")}
), genres AS (
  SELECT DISTINCT {reference_int32('"movieId"')} AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies_raw
)
SELECT user_id, genre, count(*) AS ratings, avg(score) AS rating_avg, any_value(user_avg) AS user_avg
FROM valid JOIN genres USING (movie_id) JOIN (SELECT user_id, avg(score) AS user_avg FROM valid GROUP BY 1) USING (user_id)
GROUP BY user_id, genre
"""


def ratings_against_average(ratings_raw: DataFrame) -> DataFrame:
    """Every valid rating beside the number and mean of the film's earlier ones.

    Ratings with equal times don't count for each other. A film's days are summed up
    first, and only the ratings of one film and day are put in order together, so the
    ratings of a film that everyone rates are spread over many tasks.
    """
    rows = valid_ratings(ratings_raw).withColumn("day", F.floor(F.col("rated_at") / 86400))
    days = rows.groupBy("movie_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total")
    )
    before = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = days.select("movie_id", "day", F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"))
    sooner = Window.partitionBy("movie_id", "day").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = rows.withColumns(
        {"own_n": F.count(F.lit(1)).over(sooner), "own_total": F.sum(F.col("rating").cast("double")).over(sooner)}
    )
    total = F.coalesce("total", F.lit(0.0)) + F.coalesce("own_total", F.lit(0.0))
    return (
        same_day.join(earlier_days, ["movie_id", "day"])
        .withColumn("earlier_ratings", F.coalesce("n", F.lit(0)) + F.col("own_n"))
        .withColumn("earlier_avg", F.when(F.col("earlier_ratings") > 0, total / F.col("earlier_ratings")))
        .select("user_id", "movie_id", "rating", "rated_at", "earlier_ratings", "earlier_avg")
    )


def rating_sessions(ratings_raw: DataFrame, gap: int = 86_400) -> DataFrame:
    """Each user's ratings in sessions: a rating at most ``gap`` seconds after the one
    before belongs to the same session.

    The ratings are dealt out by user once, and every later step works on that order.
    """
    rows = valid_ratings(ratings_raw).where(F.col("rated_at").between(FIRST_SECOND, LAST_SECOND))
    in_order = Window.partitionBy("user_id").orderBy("rated_at")
    previous = F.lag("rated_at").over(in_order)
    starts = F.when(previous.isNull() | (F.col("rated_at") - previous > gap), F.col("rated_at"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("starts", starts)
        .withColumn("session_start", F.max("starts").over(so_far))
        .groupBy("user_id", "session_start", "movie_id")
        .agg(F.max("rated_at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("n").alias("ratings"),
            F.count(F.lit(1)).alias("films"),
            (F.sum("total") / F.sum("n")).alias("rating_avg"),
        )
    )


RATING_AGAINST_AVERAGE_REFERENCE_SQL = f"""
WITH valid AS ({valid_ratings_reference_sql("ratings_raw")})
SELECT user_id, movie_id, rating, rated_at, count(*) OVER earlier AS earlier_ratings,
       avg(CAST(rating AS DOUBLE)) OVER earlier AS earlier_avg
FROM valid
WINDOW earlier AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATING_SESSIONS_REFERENCE_SQL = f"""
WITH valid AS (
  {valid_ratings_reference_sql("ratings_raw")} UNION ALL {valid_ratings_reference_sql("new_ratings_raw")}
), marked AS (
  SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 86400, true) AS starts
  FROM valid WHERE rated_at BETWEEN {FIRST_SECOND} AND {LAST_SECOND}
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (
    PARTITION BY user_id ORDER BY rated_at, starts DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS ratings,
       count(DISTINCT movie_id) AS films, avg(CAST(rating AS DOUBLE)) AS rating_avg
FROM numbered GROUP BY user_id, session
"""
