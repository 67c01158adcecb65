"""How many different users genres and release years reach.

Distinct counts can't be added up, but sketches of the users can. A delivery becomes one
sketch for each genre and year; a later delivery's sketches are stored beside them, and
any level of the report is a union of stored sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import float32, genre_pieces, int32, int64, year_int
from marquee.functions.parsing import reference_float32, reference_int32, reference_int64, reference_year_int

PRECISION = 14  # 2^14 registers: a standard error of 0.8%


def rater_sketches(movies_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """genre, year and raters: a sketch of the users with readable ratings for its films.

    Users are sketched per film first, so ratings are read once and a film that everyone
    rates costs each task one sketch.
    """
    films = (
        ratings_raw.select(int64("userId").alias("user_id"), int32("movieId").alias("movie_id"), float32("rating").alias("rating"))
        .where("user_id is not null and movie_id is not null and rating is not null")
        .groupBy("movie_id")
        .agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("raters"))
    )
    genres = (
        movies_raw.select(int32("movieId").alias("movie_id"), year_int("title").alias("year"), F.explode(genre_pieces("genres")).alias("genre"))
        .where("movie_id is not null")
        .distinct()
    )
    return genres.join(films, "movie_id").groupBy("genre", "year").agg(F.hll_union_agg("raters").alias("raters"))


def raters_by_genre_and_year(sketches: DataFrame) -> DataFrame:
    """Estimated users of each genre and year, each genre, each year and all films, from the
    ``rater_sketches`` of any number of deliveries."""
    level = (
        F.when(F.grouping("genre") + F.grouping("year") == 2, "all")
        .when(F.grouping("genre") == 1, "year")
        .when(F.grouping("year") == 1, "genre")
        .otherwise("genre_year")
    )
    return (
        sketches.cube("genre", "year")
        .agg(level.alias("level"), F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters"))
        .select("level", "genre", "year", "raters")
    )


#: The exact numbers that the estimates stand for.
RATERS_REFERENCE_SQL = f"""
WITH rated AS (
  SELECT DISTINCT {reference_int64('"userId"')} AS user_id, {reference_int32('"movieId"')} AS movie_id
  FROM (FROM ratings_raw UNION ALL FROM new_ratings_raw) WHERE {reference_float32("rating")} IS NOT NULL
), films AS (
  SELECT DISTINCT {reference_int32('"movieId"')} AS movie_id, {reference_year_int("title")} AS year,
         unnest(string_split(genres, '|')) AS genre
  FROM movies_raw
)
SELECT CASE grouping(genre) + 2 * grouping(year) WHEN 0 THEN 'genre_year' WHEN 1 THEN 'year' WHEN 2 THEN 'genre' ELSE 'all' END,
       genre, year, count(DISTINCT user_id)
FROM films JOIN rated USING (movie_id) WHERE user_id IS NOT NULL
GROUP BY CUBE (genre, year)
"""
