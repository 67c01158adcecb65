"""The batch jobs: raw deliveries to a curated table, stored and reported on.

* :func:`typed_etl_job` - the main job. Types the deliveries, builds the typed
  curated table, stores it as Parquet, reads the stored copy back, registers it
  for SQL and runs the four best-per-group reports in SQL and DataFrame form.
* :func:`untyped_notebook_job` - the text-keyed flavour: stored, reloaded and
  served to the listings and top-rated reports.

Reports of the stored jobs are written next to the curated table, one folder
per report, so nothing passes through the driver. Every write replaces earlier
content in its folder, so a rerun after a stop at any point leaves exactly one
complete copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.silver import SILVER_COLUMNS, typed_silver, untyped_silver
from marquee.plans import reports
from marquee.sources.catalog import register_view
from marquee.sources.landed import read_movies, read_parquet, read_ratings, write_parquet


@dataclass
class JobResult:
    """What a job produced: the curated table and its named report outputs."""

    silver: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    schemas: dict[str, DataFrame] = field(default_factory=dict)


def _store_reports(results: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    spark = next(iter(results.values())).sparkSession
    stored = {}
    for name, df in results.items():
        path = f"{out_dir}/reports/{name}"
        write_parquet(df, path)
        stored[name] = read_parquet(spark, path)
    return stored


def typed_etl_job(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    out_dir: str,
    view: str = "curated_movies",
    run_reports: bool = True,
    fmt: str | None = None,
) -> JobResult:
    """Raw catalogue and ratings text to the stored typed curated table.

    The curated table goes to ``<out_dir>/silver``; when ``run_reports`` is set,
    the four best-per-group reports, each in DataFrame and SQL form over the
    stored copy registered as ``view``, go to ``<out_dir>/reports/<name>``.
    """
    movies = read_movies(spark, movies_path, fmt)
    ratings = read_ratings(spark, ratings_path, fmt)
    silver_path = f"{out_dir}/silver"
    write_parquet(typed_silver(movies, ratings), silver_path)
    stored = register_view(read_parquet(spark, silver_path, SILVER_COLUMNS), view)
    result = JobResult(silver=stored)
    if run_reports:
        result.reports = _store_reports(
            {
                "best_by_year": reports.best_by_year(stored),
                "best_by_genre": reports.best_by_genre(stored),
                "best_action_by_year": reports.best_action_by_year(stored),
                "best_romance_by_year": reports.best_romance_by_year(stored),
                "best_by_year_sql": reports.best_by_year_sql(spark, view),
                "best_by_genre_sql": reports.best_by_genre_sql(spark, view),
                "best_action_by_year_sql": reports.best_action_by_year_sql(spark, view),
                "best_romance_by_year_sql": reports.best_romance_by_year_sql(spark, view),
            },
            out_dir,
        )
    return result


# ---------------------------------------------------------------------------
# Untyped notebook flow
# ---------------------------------------------------------------------------

UNTYPED_SILVER_COLUMNS = SILVER_COLUMNS


def listing_sql(spark: SparkSession, view: str, group: str, genre: str | None = None, k: int = 10) -> DataFrame:
    """SQL form of :func:`marquee.plans.reports.listing`."""
    where = "WHERE genre = :genre" if genre else ""
    query = f"""
SELECT {group}, movie_name, rating_avg
FROM {view}
{where}
ORDER BY {group} ASC NULLS FIRST, rating_avg DESC NULLS LAST,
         movie_id ASC NULLS LAST, movie_name ASC NULLS LAST, genre ASC NULLS LAST
LIMIT {int(k)}
"""
    return spark.sql(query, args={"genre": genre} if genre else None)


def untyped_notebook_job(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    out_dir: str,
    view: str = "curated_movies_text",
    run_reports: bool = True,
    fmt: str | None = None,
) -> JobResult:
    """Raw deliveries to the stored text-keyed curated table, reloaded and
    served to the four listings (SQL) and four top-rated reports."""
    movies = read_movies(spark, movies_path, fmt)
    ratings = read_ratings(spark, ratings_path, fmt)
    silver_path = f"{out_dir}/silver"
    write_parquet(untyped_silver(movies, ratings), silver_path)
    stored = register_view(read_parquet(spark, silver_path, UNTYPED_SILVER_COLUMNS), view)
    result = JobResult(silver=stored)
    if run_reports:
        result.reports = _store_reports(
            {
                "listing_by_year": listing_sql(spark, view, "year"),
                "listing_by_genre": listing_sql(spark, view, "genre"),
                "listing_action_by_year": listing_sql(spark, view, "year", "Action"),
                "listing_romance_by_year": listing_sql(spark, view, "year", "Romance"),
                "top_rated_by_year": reports.top_rated_by_year(stored),
                "top_rated_by_genre": reports.top_rated_by_genre(stored),
                "top_rated_action_by_year": reports.top_rated_action_by_year(stored),
                "top_rated_romance_by_year": reports.top_rated_romance_by_year(stored),
            },
            out_dir,
        )
    return result

