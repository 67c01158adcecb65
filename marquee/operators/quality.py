"""Validation and profiling of the raw deliveries.

Checks run as column expressions over each row; the only join is the lookup
of rated film ids in the catalogue, which joins the ratings against the
distinct catalogue ids (one row per id). The id list is broadcast when a
count shows it is within a fixed bound, and otherwise joined with a salted
shuffle (see :mod:`marquee.operators.joins`), so a film holding a large share
of the ratings is spread over many tasks. Profiles aggregate with partial
(map-side) aggregation first, so hot values never concentrate raw rows in one
task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    float32,
    genre_pieces,
    int32,
    int64,
    on_half_star_scale,
    year_text,
)
from marquee.functions.parsing import (
    reference_float32,
    reference_int32,
    reference_int64,
    reference_on_half_star_scale,
)
from marquee.operators.joins import salted_lookup
from marquee.sources.landed import RATINGS_COLUMNS, write_parquet

# Checks applied to each ratings row, in order; a failing row is labelled
# with the first check it fails.
RATING_CHECKS = ("bad_user", "bad_movie", "bad_rating", "off_scale", "bad_time", "unknown_movie")


def catalogue_ids(movies_raw: DataFrame) -> DataFrame:
    """The distinct readable integer film ids of the catalogue (column ``movie_id``)."""
    return (
        movies_raw.select(int32("movieId").alias("movie_id"))
        .where(F.col("movie_id").isNotNull())
        .distinct()
    )


# Largest catalogue id list that is broadcast to every task (about 20-30 MB
# as a hash table); larger lists are joined with a salted shuffle.
LOOKUP_BROADCAST_ROWS = 1_000_000


def film_lookup(ids: DataFrame, broadcast_rows: int = LOOKUP_BROADCAST_ROWS) -> Callable[[DataFrame], DataFrame]:
    """A join that adds ``known`` to rows with a movie_id: true if it is among ``ids``
    (see :func:`catalogue_ids`), else NULL.

    The ids are counted here, once for all later uses: up to ``broadcast_rows`` of
    them are broadcast, which needs no shuffle of the ratings at all; beyond that the
    lookup is a salted shuffle join, which spreads a hot film over many tasks.
    """
    known = ids.withColumn("known", F.lit(True))
    if known.count() <= broadcast_rows:
        return lambda rows: rows.join(F.broadcast(known), "movie_id", "left")
    return lambda rows: salted_lookup(rows, known, "movie_id", how="left")


def classify_ratings(
    ratings_raw: DataFrame, movies_raw: DataFrame, broadcast_rows: int = LOOKUP_BROADCAST_ROWS
) -> DataFrame:
    """:func:`classified_by` over the films of a catalogue."""
    return classified_by(film_lookup(catalogue_ids(movies_raw), broadcast_rows), ratings_raw)


def classified_by(lookup: Callable[[DataFrame], DataFrame], ratings_raw: DataFrame) -> DataFrame:
    """Every ratings row with its raw columns, typed values and ``reason``: the
    first failed check, or NULL for a row that passes them all. ``lookup`` comes
    from :func:`film_lookup`."""
    typed = ratings_raw.select(
        *RATINGS_COLUMNS,
        int64("userId").alias("user_id"),
        int32("movieId").alias("movie_id"),
        float32("rating").alias("value"),
        int64("timestamp").alias("rated_at"),
    )
    reason = (
        F.when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("movie_id").isNull(), "bad_movie")
        .when(F.col("value").isNull(), "bad_rating")
        .when(~on_half_star_scale("value"), "off_scale")
        .when(F.col("rated_at").isNull(), "bad_time")
        .when(F.col("known").isNull(), "unknown_movie")
    )
    return lookup(typed).withColumn("reason", reason).drop("known")


def quarantined(classified: DataFrame) -> DataFrame:
    """Rows of :func:`classify_ratings` that failed a check: raw columns and reason."""
    return classified.where(F.col("reason").isNotNull()).select(*RATINGS_COLUMNS, "reason")


# Largest number of seconds a Spark timestamp (microseconds in 64 bits) holds.
MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000


def validated(classified: DataFrame) -> DataFrame:
    """Rows of :func:`classify_ratings` that passed every check, typed:
    user_id bigint, movie_id int, rating float, rated_at timestamp. A time
    too far from 1970 for a timestamp becomes NULL rather than failing the
    job."""
    seconds = F.col("rated_at")
    instant = F.when(
        seconds.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(seconds)
    )
    return classified.where(F.col("reason").isNull()).select(
        "user_id",
        "movie_id",
        F.col("value").alias("rating"),
        instant.alias("rated_at"),
    )


def ratings_quarantine(ratings_raw: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """Every ratings row that fails a check, with the first failed check."""
    return quarantined(classify_ratings(ratings_raw, movies_raw))


def ratings_validated(ratings_raw: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """Every ratings row that passes all checks, typed; the quarantine's complement."""
    return validated(classify_ratings(ratings_raw, movies_raw))


def split_and_store_ratings(
    ratings_raw: DataFrame, movies_raw: DataFrame, clean_path: str, quarantine_path: str
) -> None:
    """Validate ratings and store both outcomes, replacing earlier content:
    passing rows typed at ``clean_path``, failing rows with their reason at
    ``quarantine_path``. Every input row lands in exactly one of the two.

    Each output is its own pass over the input. The classification is
    deterministic, so the two passes split the rows exactly. Recomputing it
    (a columnar scan, column expressions and a lookup of catalogue ids) costs
    less than keeping a full classified copy of the ratings on executor
    disks between the writes.
    """
    classified = classify_ratings(ratings_raw, movies_raw)
    write_parquet(quarantined(classified), quarantine_path)
    write_parquet(validated(classified), clean_path)


def movies_flaws(movies_raw: DataFrame) -> DataFrame:
    """Each distinct flawed catalogue row once per flaw it has.

    Flaws: bad_id (id does not read as a 32-bit integer), conflicting_id
    (another row with the same id text differs in title or genres),
    repeated_row (the row occurs more than once), no_year (no "(YYYY)" in the
    title), no_genres (NULL or the '(no genres listed)' placeholder),
    odd_genre (an empty piece, a piece with blanks at either end, or a piece
    repeated within the row).
    """
    rows = movies_raw.groupBy("movieId", "title", "genres").agg(F.count(F.lit(1)).alias("copies"))
    variants = rows.groupBy("movieId").agg(F.count(F.lit(1)).alias("variants"))
    rows = rows.join(variants, rows["movieId"].eqNullSafe(variants["movieId"]), "left").drop(
        variants["movieId"]
    )
    pieces = genre_pieces("genres")
    odd_piece = F.exists(pieces, lambda p: (p == F.lit("")) | (p != F.trim(p)))
    repeated_piece = F.size(F.array_distinct(pieces)) < F.size(pieces)
    flaws = F.array_compact(
        F.array(
            F.when(int32("movieId").isNull(), F.lit("bad_id")),
            F.when(F.col("variants") > 1, F.lit("conflicting_id")),
            F.when(F.col("copies") > 1, F.lit("repeated_row")),
            F.when(year_text("title") == "", F.lit("no_year")),
            F.when(
                F.col("genres").isNull() | (F.col("genres") == "(no genres listed)"),
                F.lit("no_genres"),
            ),
            F.when(F.col("genres").isNotNull() & (odd_piece | repeated_piece), F.lit("odd_genre")),
        )
    )
    return rows.select("movieId", "title", "genres", F.explode(flaws).alias("flaw"))


def exact_dedup(ratings_raw: DataFrame) -> DataFrame:
    """One row per distinct raw ratings row, all four columns compared exactly
    as text (two NULLs count as equal)."""
    return ratings_raw.select(*RATINGS_COLUMNS).distinct()


def late_rows(history_raw: DataFrame, delivery_raw: DataFrame) -> DataFrame:
    """Rows of a later delivery dated no later than the newest readable time in
    the history, with that time as ``rated_at``.

    The newest history time is a scalar subquery: Spark computes it once and
    filters the delivery with it, without joining the two tables.
    """
    newest = history_raw.select(F.max(int64("timestamp"))).scalar()
    return (
        delivery_raw.select(*RATINGS_COLUMNS, int64("timestamp").alias("rated_at"))
        .where(F.col("rated_at") <= newest)
    )


def rerated_pairs(*deliveries: DataFrame) -> DataFrame:
    """(user, film) pairs rated with at least two different readable scores
    across the deliveries: number of rows, lowest and highest score."""
    rows = deliveries[0]
    for other in deliveries[1:]:
        rows = rows.unionByName(other)
    typed = rows.select(
        int64("userId").alias("user_id"),
        int32("movieId").alias("movie_id"),
        float32("rating").alias("value"),
    ).where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    )
    pairs = typed.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return pairs.where(F.col("low") < F.col("high"))


def rating_histogram(ratings_raw: DataFrame) -> DataFrame:
    """Per film and half-star score, how many rows gave that score."""
    typed = ratings_raw.select(
        int32("movieId").alias("movie_id"), float32("rating").alias("rating")
    ).where(F.col("movie_id").isNotNull() & on_half_star_scale("rating"))
    return typed.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rows"))


def rating_text_profile(ratings_raw: DataFrame) -> DataFrame:
    """Per distinct rating text (NULL one group): its row count, the value it
    reads as, and whether that value is on the half-star scale."""
    counted = ratings_raw.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "rating",
        "rows",
        float32("rating").alias("value"),
        on_half_star_scale(float32("rating")).alias("on_scale"),
    )


def id_text_variants(movies_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Films whose id is written in more than one way across catalogue and
    ratings: number of distinct id texts, ratings rows reading as the id, and
    those among them whose text matches no catalogue id text exactly.

    Ratings are first reduced to one row per distinct id text, so the rest of
    the plan works on id spellings, not on rating rows.
    """
    rating_texts = ratings_raw.where(F.col("movieId").isNotNull()).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rating_rows")
    )
    catalogue_texts = (
        movies_raw.where(F.col("movieId").isNotNull())
        .select("movieId")
        .distinct()
        .withColumn("in_catalogue", F.lit(True))
    )
    texts = rating_texts.join(catalogue_texts, "movieId", "full_outer").select(
        "movieId",
        F.coalesce("rating_rows", F.lit(0)).alias("rating_rows"),
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
        int32("movieId").alias("movie_id"),
    )
    per_id = (
        texts.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("rating_rows").cast("bigint").alias("rating_rows"),
            F.sum(F.when(~F.col("in_catalogue"), F.col("rating_rows")).otherwise(0))
            .cast("bigint")
            .alias("unmatched_rating_rows"),
        )
    )
    return per_id.where(F.col("variants") >= 2)


def unrated_movies(movies_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Catalogue rows (repeats kept) whose integer id is NULL or matches no
    ratings row, so the curated table leaves them out."""
    rated = (
        ratings_raw.select(int32("movieId").alias("movieId"))
        .where(F.col("movieId").isNotNull())
        .distinct()
    )
    movies = movies_raw.select(int32("movieId").alias("movieId"), "title", "genres")
    return movies.join(rated, "movieId", "left_anti")


def genre_vocabulary(movies_raw: DataFrame) -> DataFrame:
    """Each distinct genre piece with the number of catalogue rows carrying it
    at least once and its total number of occurrences."""
    pieces = movies_raw.select(genre_pieces("genres").alias("pieces")).where(
        F.col("pieces").isNotNull()
    )
    per_row = pieces.select(
        F.explode(F.array_distinct("pieces")).alias("genre"), "pieces"
    ).select(
        "genre",
        F.size(F.filter("pieces", lambda p: p == F.col("genre"))).alias("occurrences"),
    )
    return per_row.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_rows"),
        F.sum("occurrences").cast("bigint").alias("piece_count"),
    )


# ---------------------------------------------------------------------------
# Reference statements (DuckDB) over movies_raw, ratings_raw, new_ratings_raw
# ---------------------------------------------------------------------------

_CLASSIFIED_REFERENCE = f"""
SELECT r.*,
       CASE WHEN {reference_int64('"userId"')} IS NULL THEN 'bad_user'
            WHEN {reference_int32('"movieId"')} IS NULL THEN 'bad_movie'
            WHEN {reference_float32("rating")} IS NULL THEN 'bad_rating'
            WHEN NOT {reference_on_half_star_scale(reference_float32("rating"))} THEN 'off_scale'
            WHEN {reference_int64('"timestamp"')} IS NULL THEN 'bad_time'
            WHEN {reference_int32('"movieId"')} NOT IN (
                 SELECT {reference_int32('"movieId"')} FROM movies_raw
                 WHERE {reference_int32('"movieId"')} IS NOT NULL) THEN 'unknown_movie'
       END AS reason
FROM ratings_raw r
"""

RATINGS_QUARANTINE_REFERENCE_SQL = f"""
SELECT "userId", "movieId", rating, "timestamp", reason
FROM ({_CLASSIFIED_REFERENCE}) WHERE reason IS NOT NULL
"""

RATINGS_VALIDATED_LOAD_REFERENCE_SQL = f"""
SELECT {reference_int64('"userId"')} AS user_id, {reference_int32('"movieId"')} AS movie_id,
       {reference_float32("rating")} AS rating,
       make_timestamp(CAST({reference_int64('"timestamp"')} AS BIGINT) * 1000000) AS rated_at
FROM ({_CLASSIFIED_REFERENCE}) WHERE reason IS NULL
"""

MOVIES_QUARANTINE_REFERENCE_SQL = f"""
WITH rows AS (
  SELECT "movieId", title, genres, count(*) AS copies FROM movies_raw GROUP BY ALL
), variants AS (
  SELECT "movieId", count(*) AS variants FROM rows GROUP BY ALL
), flagged AS (
  SELECT r."movieId", r.title, r.genres, [
    CASE WHEN {reference_int32('r."movieId"')} IS NULL THEN 'bad_id' END,
    CASE WHEN v.variants > 1 THEN 'conflicting_id' END,
    CASE WHEN r.copies > 1 THEN 'repeated_row' END,
    CASE WHEN regexp_extract(r.title, '[(]([0-9]{{4}})[)]', 1) = '' THEN 'no_year' END,
    CASE WHEN r.genres IS NULL OR r.genres = '(no genres listed)' THEN 'no_genres' END,
    CASE WHEN r.genres IS NOT NULL AND (
           len(list_filter(string_split(r.genres, '|'), lambda p: p = '' OR p <> trim(p))) > 0
           OR len(list_distinct(string_split(r.genres, '|'))) < len(string_split(r.genres, '|')))
         THEN 'odd_genre' END
  ] AS flaws
  FROM rows r JOIN variants v ON r."movieId" IS NOT DISTINCT FROM v."movieId"
)
SELECT "movieId", title, genres, flaw
FROM (SELECT "movieId", title, genres, unnest(flaws) AS flaw FROM flagged)
WHERE flaw IS NOT NULL
"""

RATINGS_EXACT_DEDUP_REFERENCE_SQL = """
SELECT DISTINCT "userId", "movieId", rating, "timestamp" FROM ratings_raw
"""

LATE_DELIVERY_ROWS_REFERENCE_SQL = f"""
SELECT "userId", "movieId", rating, "timestamp", {reference_int64('"timestamp"')} AS rated_at
FROM new_ratings_raw
WHERE {reference_int64('"timestamp"')} <= (SELECT max({reference_int64('"timestamp"')}) FROM ratings_raw)
"""

RERATED_PAIRS_REFERENCE_SQL = f"""
WITH typed AS (
  SELECT {reference_int64('"userId"')} AS user_id, {reference_int32('"movieId"')} AS movie_id,
         {reference_float32("rating")} AS value
  FROM (SELECT * FROM ratings_raw UNION ALL SELECT * FROM new_ratings_raw)
)
SELECT user_id, movie_id, count(*) AS rows, min(value) AS low, max(value) AS high
FROM typed
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
HAVING min(value) < max(value)
"""

RATING_HISTOGRAM_REFERENCE_SQL = f"""
SELECT movie_id, rating, count(*) AS rows
FROM (SELECT {reference_int32('"movieId"')} AS movie_id, {reference_float32("rating")} AS rating
      FROM ratings_raw)
WHERE movie_id IS NOT NULL AND {reference_on_half_star_scale("rating")}
GROUP BY ALL
"""

RATING_TEXT_PROFILE_REFERENCE_SQL = f"""
SELECT rating, count(*) AS rows, {reference_float32("rating")} AS value,
       {reference_on_half_star_scale(reference_float32("rating"))} AS on_scale
FROM ratings_raw GROUP BY rating
"""

ID_TEXT_VARIANTS_REFERENCE_SQL = f"""
WITH texts AS (
  SELECT "movieId" AS t FROM movies_raw WHERE "movieId" IS NOT NULL
  UNION
  SELECT "movieId" FROM ratings_raw WHERE "movieId" IS NOT NULL
), ids AS (
  SELECT {reference_int32("t")} AS movie_id, t FROM texts
), multi AS (
  SELECT movie_id, count(*) AS variants FROM ids WHERE movie_id IS NOT NULL
  GROUP BY movie_id HAVING count(*) >= 2
)
SELECT m.movie_id, m.variants,
       count(r."movieId") AS rating_rows,
       count(r."movieId") FILTER (WHERE r."movieId" NOT IN (
           SELECT "movieId" FROM movies_raw WHERE "movieId" IS NOT NULL)) AS unmatched_rating_rows
FROM multi m
LEFT JOIN ratings_raw r ON {reference_int32('r."movieId"')} = m.movie_id
GROUP BY m.movie_id, m.variants
"""

UNRATED_MOVIES_REFERENCE_SQL = f"""
SELECT {reference_int32('"movieId"')} AS "movieId", title, genres
FROM movies_raw m
WHERE {reference_int32('m."movieId"')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM ratings_raw r
                  WHERE {reference_int32('r."movieId"')} = {reference_int32('m."movieId"')})
"""

GENRE_VOCABULARY_REFERENCE_SQL = """
WITH pieces AS (
  SELECT row_number() OVER () AS row_id, unnest(string_split(genres, '|')) AS genre
  FROM movies_raw WHERE genres IS NOT NULL
)
SELECT genre, count(DISTINCT row_id) AS movie_rows, count(*) AS piece_count
FROM pieces GROUP BY genre
"""


def monthly_activity(ratings_raw: DataFrame) -> DataFrame:
    """Per calendar month (UTC) of the rating time: readable ratings, distinct
    raters and the mean score; rows whose time or score does not read are
    left out. The month is computed from the epoch seconds arithmetically, so
    it does not depend on the session time zone."""
    rows = ratings_raw.select(
        "userId",
        int64("timestamp").alias("rated_at"),
        float32("rating").alias("value"),
    ).where(F.col("rated_at").isNotNull() & F.col("value").isNotNull())
    day = F.floor(F.col("rated_at") / 86400).try_cast("int")
    month = F.trunc(F.date_from_unix_date(day), "month")
    return rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("userId").alias("raters"),
        F.avg("value").alias("mean_rating"),
    )


RATING_ACTIVITY_BY_MONTH_REFERENCE_SQL = f"""
SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER))::DATE AS month,
       count(*) AS ratings, count(DISTINCT "userId") AS raters, avg(CAST(value AS DOUBLE)) AS mean_rating
FROM (SELECT "userId", {reference_int64('"timestamp"')} AS rated_at,
             {reference_float32("rating")} AS value FROM ratings_raw)
WHERE rated_at IS NOT NULL AND value IS NOT NULL
GROUP BY 1
"""
