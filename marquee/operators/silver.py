"""The curated ("silver") table: one row per catalogue row and genre piece of
every rated film, with the film's rating count and mean.

Three flavours exist, differing in how ids, years and counts are typed:

* typed: integer ids (so "0142" and "142" are the same film), integer year
  (NULL when missing), counts of readable ratings only;
* untyped: the id and year kept as text ('' when the year is missing), joined
  on the exact id text, counting every non-NULL rating text;
* the SQL-views flavour (see :mod:`marquee.plans.sql_views`): joined on the
  exact id text like the untyped one, but with integer id, year and count.

Plan shape, for every flavour: ratings are aggregated to one row per film
before the join (partial aggregation absorbs hot films), the catalogue is
joined to those figures on the film id, and only then are genre lists
exploded, so the join sees one row per catalogue row rather than per genre.
The catalogue is the streamed side and the per-film figures the buffered one,
so a film repeated many times in the catalogue never has to fit in memory, and
adaptive execution can still split such a partition or broadcast the figures
when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import genre_pieces, int32, year_int, year_text
from marquee.functions.parsing import reference_int32, reference_year_int, reference_year_text
from marquee.operators.stats import (
    RATING_STATS_RAW_KEY_REFERENCE_SQL,
    rating_stats,
    rating_stats_raw_key,
    rating_stats_reference_sql,
)

SILVER_COLUMNS = ("movie_id", "movie_name", "year", "genre", "rating_count", "rating_avg")


def with_release_year(movies_raw: DataFrame) -> DataFrame:
    """The catalogue with an integer movieId and the release year parsed from
    each title: the first "(" followed by four ASCII digits and ")"."""
    return movies_raw.select(
        int32("movieId").alias("movieId"), "title", "genres", year_int("title").alias("year")
    )


def genre_rows(movies_raw: DataFrame) -> DataFrame:
    """One row per catalogue row and genre piece, pieces kept exactly; a NULL
    genre list gives no row, an empty one a single '' piece."""
    return with_release_year(movies_raw).select(
        "movieId", "title", "genres", "year", F.explode(genre_pieces("genres")).alias("genre")
    )


def typed_silver_from_stats(movies_raw: DataFrame, stats: DataFrame) -> DataFrame:
    """Typed curated rows for the films present in ``stats``
    (movieId int, rating_count bigint, rating_avg double)."""
    movies = movies_raw.select(int32("movieId").alias("movie_id"), "title", "genres")
    figures = stats.withColumnRenamed("movieId", "movie_id")
    joined = movies.join(figures, "movie_id", "inner")
    return joined.select(
        "movie_id",
        F.col("title").alias("movie_name"),
        year_int("title").alias("year"),
        F.explode(genre_pieces("genres")).alias("genre"),
        F.col("rating_count").cast("bigint").alias("rating_count"),
        F.col("rating_avg").cast("double").alias("rating_avg"),
    )


def typed_silver(movies_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """The typed curated table from the raw catalogue and ratings.

    Films whose integer id has at least one ratings row take part, even when
    none of those ratings reads (count 0, mean NULL). Repeated catalogue rows
    give repeated curated rows.
    """
    return typed_silver_from_stats(movies_raw, rating_stats(ratings_raw))


def untyped_silver(movies_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """The text-keyed curated table: movie_id and year as text."""
    stats = rating_stats_raw_key(ratings_raw).withColumnRenamed("movieId", "movie_id")
    movies = movies_raw.select(F.col("movieId").alias("movie_id"), "title", "genres")
    joined = movies.join(stats, "movie_id", "inner")
    return joined.select(
        "movie_id",
        F.col("title").alias("movie_name"),
        year_text("title").alias("year"),
        F.explode(genre_pieces("genres")).alias("genre"),
        "rating_count",
        "rating_avg",
    )


# ---------------------------------------------------------------------------
# Reference statements (DuckDB) over movies_raw and ratings_raw
# ---------------------------------------------------------------------------

RELEASE_YEAR_REFERENCE_SQL = f"""
SELECT {reference_int32('"movieId"')} AS "movieId", title, genres,
       {reference_year_int("title")} AS year
FROM movies_raw
"""

GENRE_ROWS_REFERENCE_SQL = f"""
SELECT {reference_int32('"movieId"')} AS "movieId", title, genres,
       {reference_year_int("title")} AS year,
       unnest(string_split(genres, '|')) AS genre
FROM movies_raw
"""

def typed_silver_reference_sql(ratings_source: str) -> str:
    """The typed curated table over the catalogue and the ratings relation
    ``ratings_source``."""
    return f"""
SELECT m.movie_id, m.movie_name, m.year, m.genre, r.rating_count, r.rating_avg
FROM (SELECT {reference_int32('"movieId"')} AS movie_id, title AS movie_name,
             {reference_year_int("title")} AS year,
             unnest(string_split(genres, '|')) AS genre
      FROM movies_raw) m
JOIN ({rating_stats_reference_sql(ratings_source)}) r ON m.movie_id = r."movieId"
"""


TYPED_SILVER_REFERENCE_SQL = typed_silver_reference_sql("ratings_raw")

UNTYPED_SILVER_REFERENCE_SQL = f"""
SELECT m."movieId" AS movie_id, m.title AS movie_name,
       {reference_year_text("m.title")} AS year,
       unnest(string_split(m.genres, '|')) AS genre,
       r.rating_count, r.rating_avg
FROM movies_raw m
JOIN ({RATING_STATS_RAW_KEY_REFERENCE_SQL}) r ON m."movieId" = r."movieId"
"""

# Column names and type names of the typed curated table, in order.
SILVER_SCHEMA_REFERENCE_SQL = """
SELECT col_name, data_type FROM (VALUES (1, 'movie_id', 'int'), (2, 'movie_name', 'string'), (3, 'year', 'int'),
                      (4, 'genre', 'string'), (5, 'rating_count', 'bigint'), (6, 'rating_avg', 'double'))
       AS t(position, col_name, data_type)
ORDER BY position
"""
