"""Films that the catalogue lists under several ids, and their joint figures.

Two catalogue rows name the same film if they share the id, or the title with its
release year. Chains of such matches are followed to the end: ids are the vertices
of a graph, each title links its ids to the smallest of them, and a film is a
connected component. Ratings are summed per id before they meet the films.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import int32
from marquee.functions.parsing import reference_float32, reference_int32
from marquee.operators.components import component_roots
from marquee.operators.joins import salted_lookup
from marquee.operators.stats import rating_sums
from marquee.sources.storage import stored


def title_key(title: str) -> Column:
    """The title as compared between rows: runs of spaces as one, none at the ends,
    A-Z as a-z; NULL without a parenthesised four-digit year."""
    spaced = F.trim(F.regexp_replace(title, " +", " "))
    lowered = F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.col(title).rlike(r"\([0-9]{4}\)"), lowered)


def merged_film_stats(movies_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Per catalogue id: the film's smallest id, how many ids it has, and the count
    and mean of the readable ratings of all of them (0 and NULL if there are none).

    Catalogue rows whose id doesn't read as a 32-bit integer are left out.
    """
    catalogue = stored(
        movies_raw.select(int32("movieId").alias("movie_id"), title_key("title").alias("title"))
        .where("movie_id is not null")
        .distinct(),
        "merged_films",
    )
    titled = catalogue.where("title is not null")
    smallest = titled.groupBy("title").agg(F.min("movie_id").alias("first_id"))
    links = salted_lookup(titled, smallest, "title", "inner").select(
        F.col("first_id").cast("long").alias("a"), F.col("movie_id").cast("long").alias("b")
    )
    roots = component_roots(links).select(F.col("vertex").cast("int").alias("movie_id"), "root")
    ids = stored(
        catalogue.select("movie_id").distinct().join(roots, "movie_id", "left")
        .select("movie_id", F.coalesce("root", F.col("movie_id").cast("long")).alias("root")),
        "merged_films",
    )
    films = (
        ids.join(rating_sums(ratings_raw, key="movie_id"), "movie_id", "left")
        .groupBy("root")
        .agg(
            F.min("movie_id").alias("film_id"),
            F.count(F.lit(1)).alias("ids"),
            F.coalesce(F.sum("rating_count"), F.lit(0)).alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return salted_lookup(ids, films, "root", "inner").select(
        "movie_id", "film_id", "ids", "rating_count",
        F.try_divide("rating_sum", "rating_count").alias("rating_avg"),
    )


# Follows the matches between ids step by step until no new one is found.
MERGED_FILM_STATS_REFERENCE_SQL = f"""
WITH RECURSIVE catalogue AS (
    SELECT DISTINCT {reference_int32('"movieId"')} AS id,
        CASE WHEN regexp_matches(title, '[(][0-9]{{4}}[)]')
            THEN translate(trim(regexp_replace(title, ' +', ' ', 'g'), ' '),
                '{string.ascii_uppercase}', '{string.ascii_lowercase}') END AS title
    FROM movies_raw
    WHERE {reference_int32('"movieId"')} IS NOT NULL
),
matches AS (SELECT DISTINCT l.id AS a, r.id AS b FROM catalogue l JOIN catalogue r ON l.title = r.title OR l.id = r.id),
same(id, other) AS (
    SELECT a, b FROM matches
    UNION
    SELECT s.id, m.b FROM same s JOIN matches m ON s.other = m.a
),
scores AS (
    SELECT {reference_int32('"movieId"')} AS id, CAST({reference_float32('rating')} AS DOUBLE) AS score FROM ratings_raw
),
figures AS (SELECT id, count(score) AS n, sum(score) AS total FROM scores GROUP BY id)
SELECT s.id, min(s.other), count(*), CAST(coalesce(sum(n), 0) AS BIGINT), sum(total) / nullif(sum(n), 0)
FROM same s LEFT JOIN figures f ON f.id = s.other
GROUP BY s.id
"""
