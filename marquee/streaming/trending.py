"""A weekly board of films whose ratings suddenly rise, kept while ratings stream in.

Counts per film and week live in the streaming state store; a late rating changes the
count of its own week, however old that is. Each micro-batch logs the counts it
changed and works out the board rows of just those films and weeks (and of the weeks
after, which are compared with them). A batch that Spark replays after a restart writes
the same folders again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import float32, int32, int64
from marquee.functions.parsing import reference_float32, reference_int32, reference_int64
from marquee.operators.activity import FIRST_SECOND, LAST_SECOND
from marquee.sources.changelog import BATCH
from marquee.sources.landed import write_parquet
from marquee.streaming.ratings import StreamTarget, _run

KEYS = ["week", "movie_id"]
COUNTS, TRENDING, CORRECTED = "counts", "trending", "corrected"
LEAST_RATINGS, LEAST_RISE = 10, 2


def weekly_counts(ratings: DataFrame) -> DataFrame:
    """Readable ratings of each film in each week, named by its Monday (UTC)."""
    day = F.date_from_unix_date(F.floor(F.col("at") / 86_400).cast("int"))
    readable = ratings.select(
        int32("movieId").alias("movie_id"), float32("rating").alias("rating"), int64("timestamp").alias("at")
    ).where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("at").between(FIRST_SECOND, LAST_SECOND))
    return readable.groupBy(F.trunc(day, "week").alias("week"), "movie_id").agg(F.count(F.lit(1)).alias("ratings"))


def board_rows(counts: DataFrame, keys: DataFrame) -> DataFrame:
    """For each film and week of ``keys``: ratings, previous_ratings and whether the film trends."""
    earlier = counts.select(F.date_add("week", 7).alias("week"), "movie_id", F.col("ratings").alias("previous_ratings"))
    own = keys.join(counts, KEYS, "left").join(earlier, KEYS, "left").fillna(0, ["ratings", "previous_ratings"])
    rises = F.col("ratings") >= LEAST_RISE * F.col("previous_ratings")
    return own.withColumn("trends", (F.col("ratings") >= LEAST_RATINGS) & rises)


def start_trending(
    ratings_stream: DataFrame, target: StreamTarget, available_now: bool = True, processing_time: str | None = None
):
    """Keep the board under ``target.table`` current. Returns the running StreamingQuery."""
    spark = ratings_stream.sparkSession
    counts, board = target.log(spark, COUNTS, KEYS), target.log(spark, TRENDING, KEYS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts.append(batch, batch_id, target.compact_every)
        changed = spark.read.parquet(f"{counts.path}/{BATCH}={batch_id}").select(*KEYS)
        touched = changed.union(changed.select(F.date_add("week", 7).alias("week"), "movie_id")).distinct()
        rows = board_rows(counts.current(upto=batch_id), touched)
        published = board.current(upto=batch_id - 1)
        corrected = rows.limit(0)
        if published is not None:
            before = published.select(*KEYS, *[F.col(c).alias(f"old_{c}") for c in ("ratings", "previous_ratings", "trends")])
            both = rows.join(before, KEYS, "left")
            differs = F.struct("ratings", "previous_ratings") != F.struct("old_ratings", "old_previous_ratings")
            shown = F.coalesce("old_trends", F.lit(False))
            last = published.where("trends").agg(F.max("week")).first()[0]
            corrected = both.where((F.col("week") <= F.lit(last)) & ((shown != F.col("trends")) | (shown & differs)))
        write_parquet(corrected.select("week").distinct(), f"{target.table}/{CORRECTED}/{BATCH}={batch_id}")
        board.append(rows, batch_id, target.compact_every)

    return _run(weekly_counts(ratings_stream).writeStream.outputMode("update").foreachBatch(publish), target, available_now, processing_time)


def stored_trending(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The board as it stands: one row for each week and trending film."""
    return target.log(spark, TRENDING, KEYS).current().where("trends").select("week", "movie_id", "ratings", "previous_ratings")


def corrected_weeks(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """week and batch: the weeks that a micro-batch changed after they had been published."""
    return spark.read.schema(f"week date, {BATCH} int").parquet(f"{target.table}/{CORRECTED}")


TRENDING_FILMS_REFERENCE_SQL = f"""
WITH readable AS (
  SELECT {reference_int32('"movieId"')} AS movie_id, {reference_int64('"timestamp"')} AS rated_at
  FROM ratings_raw WHERE {reference_float32("rating")} IS NOT NULL
), weekly AS (
  SELECT CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS DATE) AS week,
         movie_id, count(*) AS ratings
  FROM readable WHERE movie_id IS NOT NULL AND rated_at BETWEEN {FIRST_SECOND} AND {LAST_SECOND}
  GROUP BY ALL
)
SELECT now.week, now.movie_id, now.ratings, coalesce(before.ratings, 0) AS previous_ratings
FROM weekly AS now LEFT JOIN weekly AS before ON before.movie_id = now.movie_id AND before.week = now.week - 7
WHERE now.ratings >= {LEAST_RATINGS} AND now.ratings >= {LEAST_RISE} * coalesce(before.ratings, 0)
"""
