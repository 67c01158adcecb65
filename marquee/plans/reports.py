"""Ranking reports over the curated tables.

Each "best film" report exists in two forms that return the same rows: a
DataFrame plan and Spark SQL text over a registered view. Both use the same
total order (highest mean, NaN above every number and NULL below all; then the
highest count; then film id and name as tie-breakers). The DataFrame form filters
directly on ``row_number`` and the SQL form aggregates, so both reduce each group
inside every task before the shuffle. Genre filters apply first and reach the
Parquet scan of a stored table as pushed filters.

No minimum number of ratings applies anywhere: one 5.0 vote beats many 4.9s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import by_rating, ordered_head, rating_place_sql, top_n_per_group
from marquee.operators.silver import TYPED_SILVER_REFERENCE_SQL, UNTYPED_SILVER_REFERENCE_SQL

REPORT_COLUMNS = ("movie_name", "rating_avg", "rating_count")

# ---------------------------------------------------------------------------
# Best film per group (typed and SQL-views curated tables)
# ---------------------------------------------------------------------------


def best_per_group(silver: DataFrame, group: str, genre: str | None = None) -> DataFrame:
    """Winner of each ``group`` value (``"year"`` or ``"genre"``).

    Year reports drop rows without a year; genre reports keep them. With
    ``genre``, only rows whose genre equals it exactly take part.
    """
    rows = silver
    if genre is not None:
        rows = rows.where(F.col("genre") == F.lit(genre))
    if group == "year":
        rows = rows.where(F.col("year").isNotNull())
    winners = top_n_per_group(rows, [group], by_rating())
    ordering = F.col(group).desc() if group == "year" else F.col(group).asc()
    return winners.select(group, *REPORT_COLUMNS).orderBy(ordering)


def best_by_year(silver: DataFrame) -> DataFrame:
    """Best-rated film of each release year, newest year first."""
    return best_per_group(silver, "year")


def best_by_genre(silver: DataFrame) -> DataFrame:
    """Best-rated film of each genre label (compared exactly), films without a
    year included; genres in ascending order."""
    return best_per_group(silver, "genre")


def best_action_by_year(silver: DataFrame) -> DataFrame:
    """Best-rated 'Action' film of each release year, newest first."""
    return best_per_group(silver, "year", genre="Action")


def best_romance_by_year(silver: DataFrame) -> DataFrame:
    """Best-rated 'Romance' film of each release year, newest first."""
    return best_per_group(silver, "year", genre="Romance")


def _winners_sql(spark: SparkSession, view: str, group: str, genre: str | None = None) -> DataFrame:
    """SQL form of :func:`best_per_group` over the registered view ``view``: an
    aggregate instead of a ranking, so tasks send on one film per group."""
    wanted = {"year": "year IS NOT NULL", "genre": "true"}[group]
    if genre is not None:
        wanted += " AND genre = :genre"
    return spark.sql(
        f"""
        SELECT {group}, best.movie_name, best.rating_avg, best.rating_count
        FROM (
            SELECT {group}, min_by(struct(movie_name, rating_avg, rating_count), {rating_place_sql()}) AS best
            FROM {view}
            WHERE {wanted}
            GROUP BY {group}
        )
        ORDER BY {group} {"DESC" if group == "year" else "ASC"}
        """,
        args={} if genre is None else {"genre": genre},
    )


def best_by_year_sql(spark: SparkSession, view: str) -> DataFrame:
    """SQL form of :func:`best_by_year` over the curated view ``view``."""
    return _winners_sql(spark, view, "year")


def best_by_genre_sql(spark: SparkSession, view: str) -> DataFrame:
    """SQL form of :func:`best_by_genre`."""
    return _winners_sql(spark, view, "genre")


def best_action_by_year_sql(spark: SparkSession, view: str) -> DataFrame:
    """SQL form of :func:`best_action_by_year`."""
    return _winners_sql(spark, view, "year", "Action")


def best_romance_by_year_sql(spark: SparkSession, view: str) -> DataFrame:
    """SQL form of :func:`best_romance_by_year`."""
    return _winners_sql(spark, view, "year", "Romance")


def best_by_genre_year(silver: DataFrame) -> DataFrame:
    """Best-rated film of every (genre, year) pair with a year: the Action and
    Romance reports generalised to all genres in one ranking pass."""
    rows = silver.where(F.col("year").isNotNull())
    winners = top_n_per_group(rows, ["genre", "year"], by_rating())
    return winners.select("genre", "year", *REPORT_COLUMNS)


def most_rated_by_year(silver: DataFrame) -> DataFrame:
    """The film with the most readable ratings in each release year."""
    rows = silver.where(F.col("year").isNotNull())
    order = [
        F.col("rating_count").desc_nulls_last(),
        F.col("movie_id").asc_nulls_last(),
        F.col("movie_name").asc_nulls_last(),
    ]
    winners = top_n_per_group(rows, ["year"], order)
    return winners.select("year", "movie_name", "rating_count", "rating_avg")


# ---------------------------------------------------------------------------
# Top-n reports (typed curated table)
# ---------------------------------------------------------------------------

FILM_COLUMNS = ("movie_id", "movie_name", "year", "rating_count", "rating_avg")


def rated_films(silver: DataFrame) -> DataFrame:
    """The curated table with genre dropped and repeated rows removed: one row
    per distinct (movie_id, movie_name, year, rating_count, rating_avg)."""
    return silver.select(*FILM_COLUMNS).distinct()


def top_n_by_year(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated films of each release year, each film once."""
    films = rated_films(silver).where(F.col("year").isNotNull())
    ranked = top_n_per_group(films, ["year"], by_rating(), n=n, rank_col="rank")
    return ranked.select("year", "rank", "movie_id", "movie_name", "rating_avg", "rating_count")


def top_n_by_genre(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated films of each genre label; repeated rows (a label
    twice in one list, a repeated catalogue row) count once."""
    rows = silver.distinct()
    ranked = top_n_per_group(rows, ["genre"], by_rating(), n=n, rank_col="rank")
    return ranked.select(
        "genre", "rank", "movie_id", "movie_name", "year", "rating_avg", "rating_count"
    )


def top_rated_overall(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-rated films of the whole catalogue, each film once.

    The top ``k`` is taken first (a per-task top-k, then a merge of at most
    ``k`` rows per task), so numbering the ``k`` survivors needs no global
    sort of the catalogue.
    """
    head = ordered_head(rated_films(silver), by_rating(), k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*by_rating())))
    return ranked.select("rank", "movie_id", "movie_name", "year", "rating_avg", "rating_count")


# ---------------------------------------------------------------------------
# Summaries (typed curated table)
# ---------------------------------------------------------------------------


def genre_summary(silver: DataFrame) -> DataFrame:
    """Per genre label: curated rows, mean of their rating means, mean count."""
    return silver.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("rating_avg").alias("mean_of_avg"),
        F.avg("rating_count").alias("mean_count"),
    )


def year_summary(silver: DataFrame) -> DataFrame:
    """Per release year (NULL year one group): rated films, mean of their
    rating means, mean count; each film counted once whatever its genres."""
    return rated_films(silver).groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("rating_avg").alias("mean_of_avg"),
        F.avg("rating_count").alias("mean_count"),
    )


# ---------------------------------------------------------------------------
# Untyped curated table: top-rated reports and listings
# ---------------------------------------------------------------------------

UNTYPED_TIE_BREAKERS = ("movie_id", "movie_name", "genre")


def top_rated_per_group(silver: DataFrame, group: str, genre: str | None = None) -> DataFrame:
    """Highest mean of each ``group`` value; the count does not rank, and a
    missing year ('') is a group of its own."""
    rows = silver if genre is None else silver.where(F.col("genre") == F.lit(genre))
    order = by_rating(count=None, tie_breakers=UNTYPED_TIE_BREAKERS)
    winners = top_n_per_group(rows, [group], order)
    return winners.select(group, *REPORT_COLUMNS)


def top_rated_by_year(silver: DataFrame) -> DataFrame:
    return top_rated_per_group(silver, "year")


def top_rated_by_genre(silver: DataFrame) -> DataFrame:
    return top_rated_per_group(silver, "genre")


def top_rated_action_by_year(silver: DataFrame) -> DataFrame:
    return top_rated_per_group(silver, "year", genre="Action")


def top_rated_romance_by_year(silver: DataFrame) -> DataFrame:
    return top_rated_per_group(silver, "year", genre="Romance")


def listing(silver: DataFrame, group: str, genre: str | None = None, k: int = 10) -> DataFrame:
    """The first ``k`` curated rows sorted by ``group`` ascending (code-point
    order, so '' first) then mean descending, in that order."""
    rows = silver if genre is None else silver.where(F.col("genre") == F.lit(genre))
    order = [F.col(group).asc_nulls_first(), *by_rating(count=None, tie_breakers=UNTYPED_TIE_BREAKERS)]
    return ordered_head(rows, order, k).select(group, "movie_name", "rating_avg")


def listing_by_year(silver: DataFrame) -> DataFrame:
    return listing(silver, "year")


def listing_by_genre(silver: DataFrame) -> DataFrame:
    return listing(silver, "genre")


def listing_action_by_year(silver: DataFrame) -> DataFrame:
    return listing(silver, "year", genre="Action")


def listing_romance_by_year(silver: DataFrame) -> DataFrame:
    return listing(silver, "year", genre="Romance")


# ---------------------------------------------------------------------------
# Reference statements (DuckDB) for the reports above
# ---------------------------------------------------------------------------

_BEST_ORDER = (
    "rating_avg DESC NULLS LAST, rating_count DESC NULLS LAST, "
    "movie_id ASC NULLS LAST, movie_name ASC NULLS LAST"
)
_TOP_RATED_ORDER = (
    "rating_avg DESC NULLS LAST, movie_id ASC NULLS LAST, "
    "movie_name ASC NULLS LAST, genre ASC NULLS LAST"
)


def best_reference(silver_sql: str, group: str, where: str) -> str:
    direction = "DESC" if group == "year" else "ASC"
    return f"""
WITH silver AS ({silver_sql})
SELECT {group}, movie_name, rating_avg, rating_count
FROM silver
{where}
QUALIFY row_number() OVER (PARTITION BY {group} ORDER BY {_BEST_ORDER}) = 1
ORDER BY {group} {direction}
"""


BEST_BY_YEAR_REFERENCE_SQL = best_reference(
    TYPED_SILVER_REFERENCE_SQL, "year", "WHERE year IS NOT NULL"
)
BEST_BY_GENRE_REFERENCE_SQL = best_reference(TYPED_SILVER_REFERENCE_SQL, "genre", "")
BEST_ACTION_BY_YEAR_REFERENCE_SQL = best_reference(
    TYPED_SILVER_REFERENCE_SQL, "year", "WHERE genre = 'Action' AND year IS NOT NULL"
)
BEST_ROMANCE_BY_YEAR_REFERENCE_SQL = best_reference(
    TYPED_SILVER_REFERENCE_SQL, "year", "WHERE genre = 'Romance' AND year IS NOT NULL"
)
BEST_BY_GENRE_YEAR_REFERENCE_SQL = f"""
WITH silver AS ({TYPED_SILVER_REFERENCE_SQL})
SELECT genre, year, movie_name, rating_avg, rating_count
FROM silver WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY genre, year ORDER BY {_BEST_ORDER}) = 1
"""

MOST_RATED_BY_YEAR_REFERENCE_SQL = f"""
WITH silver AS ({TYPED_SILVER_REFERENCE_SQL})
SELECT year, movie_name, rating_count, rating_avg
FROM silver WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year
        ORDER BY rating_count DESC NULLS LAST, movie_id ASC NULLS LAST,
                 movie_name ASC NULLS LAST) = 1
"""

TOP_N_BY_YEAR_REFERENCE_SQL = f"""
WITH silver AS ({TYPED_SILVER_REFERENCE_SQL}),
films AS (SELECT DISTINCT movie_id, movie_name, year, rating_count, rating_avg FROM silver)
SELECT year, CAST(rank AS INTEGER) AS rank, movie_id, movie_name, rating_avg, rating_count
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY {_BEST_ORDER}) AS rank
      FROM films WHERE year IS NOT NULL)
WHERE rank <= 10
"""

TOP_N_BY_GENRE_REFERENCE_SQL = f"""
WITH silver AS ({TYPED_SILVER_REFERENCE_SQL}),
rows AS (SELECT DISTINCT * FROM silver)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, movie_name, year, rating_avg, rating_count
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY {_BEST_ORDER}) AS rank FROM rows)
WHERE rank <= 10
"""

TOP_RATED_OVERALL_REFERENCE_SQL = f"""
WITH silver AS ({TYPED_SILVER_REFERENCE_SQL}),
films AS (SELECT DISTINCT movie_id, movie_name, year, rating_count, rating_avg FROM silver)
SELECT CAST(rank AS INTEGER) AS rank, movie_id, movie_name, year, rating_avg, rating_count
FROM (SELECT *, row_number() OVER (ORDER BY {_BEST_ORDER}) AS rank FROM films)
WHERE rank <= 20
"""

GENRE_SUMMARY_REFERENCE_SQL = f"""
WITH silver AS ({TYPED_SILVER_REFERENCE_SQL})
SELECT genre, count(*) AS films, avg(rating_avg) AS mean_of_avg,
       avg(CAST(rating_count AS DOUBLE)) AS mean_count
FROM silver GROUP BY genre
"""

YEAR_SUMMARY_REFERENCE_SQL = f"""
WITH silver AS ({TYPED_SILVER_REFERENCE_SQL}),
films AS (SELECT DISTINCT movie_id, movie_name, year, rating_count, rating_avg FROM silver)
SELECT year, count(*) AS films, avg(rating_avg) AS mean_of_avg,
       avg(CAST(rating_count AS DOUBLE)) AS mean_count
FROM films GROUP BY year
"""


def _top_rated_reference(group: str, genre: str | None) -> str:
    where = f"WHERE genre = '{genre}'" if genre else ""
    return f"""
WITH silver AS ({UNTYPED_SILVER_REFERENCE_SQL})
SELECT {group}, movie_name, rating_avg, rating_count
FROM silver {where}
QUALIFY row_number() OVER (PARTITION BY {group} ORDER BY {_TOP_RATED_ORDER}) = 1
"""


TOP_RATED_BY_YEAR_REFERENCE_SQL = _top_rated_reference("year", None)
TOP_RATED_BY_GENRE_REFERENCE_SQL = _top_rated_reference("genre", None)
TOP_RATED_ACTION_BY_YEAR_REFERENCE_SQL = _top_rated_reference("year", "Action")
TOP_RATED_ROMANCE_BY_YEAR_REFERENCE_SQL = _top_rated_reference("year", "Romance")


def _listing_reference(group: str, genre: str | None) -> str:
    where = f"WHERE genre = '{genre}'" if genre else ""
    return f"""
WITH silver AS ({UNTYPED_SILVER_REFERENCE_SQL})
SELECT {group}, movie_name, rating_avg
FROM silver {where}
ORDER BY {group} ASC NULLS FIRST, {_TOP_RATED_ORDER}
LIMIT 10
"""


LISTING_BY_YEAR_REFERENCE_SQL = _listing_reference("year", None)
LISTING_BY_GENRE_REFERENCE_SQL = _listing_reference("genre", None)
LISTING_ACTION_BY_YEAR_REFERENCE_SQL = _listing_reference("year", "Action")
LISTING_ROMANCE_BY_YEAR_REFERENCE_SQL = _listing_reference("year", "Romance")


# ---------------------------------------------------------------------------
# Vote-weighted best film per year
# ---------------------------------------------------------------------------


def best_by_year_weighted(silver: DataFrame, min_votes: float = 10.0) -> DataFrame:
    """Best film of each release year by a vote-weighted mean, so that a film
    with one 5.0 vote no longer beats films with hundreds of 4.9s.

    weighted = (v * R + m * C) / (v + m), where v is the film's readable
    rating count, R its mean, m = ``min_votes`` and C the mean of all readable
    ratings of the curated films, each film id counted once. A film without a
    readable rating, or with NaN among its scores, gets C. Ties: higher count, then
    film id and name. The catalogue-wide mean C is a scalar subquery, computed once.
    """
    films = rated_films(silver)
    usable = (F.col("rating_count") > 0) & ~F.isnan("rating_avg")
    once = films.where(usable).select("movie_id", "rating_count", "rating_avg").distinct()
    overall = once.select(
        F.try_divide(F.sum(F.col("rating_avg") * F.col("rating_count")), F.sum("rating_count"))
    ).scalar()
    v = F.col("rating_count").cast("double")
    weighted = F.when(
        usable, (v * F.col("rating_avg") + F.lit(min_votes) * overall) / (v + F.lit(min_votes))
    ).otherwise(overall)
    rows = films.where(F.col("year").isNotNull()).withColumn("weighted_rating", weighted)
    order = by_rating(avg="weighted_rating")
    winners = top_n_per_group(rows, ["year"], order)
    return winners.select(
        "year", "movie_name", "weighted_rating", "rating_avg", "rating_count"
    ).orderBy(F.col("year").desc())


BEST_BY_YEAR_WEIGHTED_REFERENCE_SQL = f"""
WITH silver AS ({TYPED_SILVER_REFERENCE_SQL}),
films AS (SELECT DISTINCT movie_id, movie_name, year, rating_count, rating_avg FROM silver),
once AS (SELECT DISTINCT movie_id, rating_count, rating_avg FROM films
         WHERE rating_count > 0 AND NOT isnan(rating_avg)),
overall AS (SELECT sum(rating_avg * rating_count) / sum(rating_count) AS c FROM once),
weighted AS (
  SELECT f.*, CASE WHEN rating_count > 0 AND NOT isnan(rating_avg)
                   THEN (rating_count * rating_avg + 10.0 * o.c) / (rating_count + 10.0)
                   ELSE o.c END AS weighted_rating
  FROM films f, overall o WHERE year IS NOT NULL
)
SELECT year, movie_name, weighted_rating, rating_avg, rating_count
FROM weighted
QUALIFY row_number() OVER (PARTITION BY year ORDER BY weighted_rating DESC NULLS LAST,
        rating_count DESC NULLS LAST, movie_id ASC NULLS LAST, movie_name ASC NULLS LAST) = 1
ORDER BY year DESC
"""
