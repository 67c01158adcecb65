"""A release of ratings for study: enough data on every user and film, and users
under numbers that don't tell who they are.

Dropping a film with few users may leave one of its users with too few films, and so
on, so users and films are dropped in turn until all that are left have enough. The
ratings are stored once; each step only adds to the lists of dropped users and films,
which are small beside the ratings they leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import global_positions
from marquee.operators.stats import valid_ratings
from marquee.sources.storage import new_run_dir, stored

LEAST_FILMS = LEAST_USERS = 20


def well_covered(pairs: DataFrame, least_films: int = LEAST_FILMS, least_users: int = LEAST_USERS) -> DataFrame:
    """The largest part of ``pairs`` (user_id, movie_id and others, each pair once) in
    which every user has ``least_films`` films and every film ``least_users`` users.
    There is only one; it may be empty."""
    spark = pairs.sparkSession
    folder = new_run_dir(spark, "well_covered")
    least = {"movie_id": least_users, "user_id": least_films}
    schema = {key: pairs.select(key).schema for key in least}
    for key in least:
        spark.createDataFrame([], schema[key]).write.parquet(f"{folder}/{key}")

    def left() -> DataFrame:
        rows = pairs
        for key in least:
            rows = rows.join(spark.read.schema(schema[key]).parquet(f"{folder}/{key}"), key, "left_anti")
        return rows

    settled = 0  # of the two sides, those with nothing to drop since the last change
    while settled < len(least):
        for key, enough in least.items():
            few = stored(left().groupBy(key).count().where(F.col("count") < enough).select(key), "well_covered")
            if few.isEmpty():
                settled += 1
            else:
                settled = 0
                few.write.mode("append").parquet(f"{folder}/{key}")
            if settled == len(least):
                break
    return left()


def research_release(ratings_raw: DataFrame) -> DataFrame:
    """release_user, movie_id, rating and rated_at of each user's last valid rating of a
    film (the higher score on a tie), for users and films with enough of them.

    Users are numbered from 1 in the order of random keys, which are drawn anew for each
    release and are no part of it.
    """
    last = F.max(F.struct("rated_at", "rating")).alias("last")
    pairs = stored(valid_ratings(ratings_raw).groupBy("user_id", "movie_id").agg(last), "research_release")
    released = stored(well_covered(pairs), "research_release")
    keyed = stored(released.select("user_id").distinct().withColumn("key", F.expr("uuid()")), "research_release")
    numbers = global_positions(keyed, [F.col("key")], "release_user").select("user_id", "release_user")
    return (
        released.join(numbers, "user_id")
        .select(F.col("release_user").cast("long").alias("release_user"), "movie_id", "last.rating", "last.rated_at")
        .orderBy("release_user", "movie_id")
    )
