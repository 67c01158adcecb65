"""Ready-to-run reports and jobs over a folder of delivered tables.

Each function takes a session and a folder holding the deliveries movies_raw,
ratings_raw and new_ratings_raw, each as ``.parquet`` or ``.csv``,
and returns the result as a DataFrame. Jobs that store data write under a
fresh run folder inside the session's ``spark.checkpoint.dir``; those that take an
``out_dir`` write there instead, replacing what an earlier run of the job stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import int32, int64
from marquee.operators import (
    activity,
    estimates,
    floods,
    liked_together,
    merged_films,
    quality,
    rating_model,
    reach,
    recommend,
    reliability,
    research,
    stats,
)
from marquee.operators import near_titles as titles
from marquee.operators import silver as curated
from marquee.operators import similar_films as similarity
from marquee.plans import jobs, publish, refresh, reports, sql_views
from marquee.operators.sampling import hashed_sample
from marquee.sources.catalog import describe_schema, preview, register_view
from marquee.sources.landed import (
    RATINGS_COLUMNS,
    read_movies,
    read_parquet,
    read_ratings,
    write_parquet,
)
from marquee.sources.storage import new_run_dir, path_exists
from marquee.streaming import ratings as streams
from marquee.streaming import trending

MOVIES = "movies_raw"
RATINGS = "ratings_raw"
NEW_RATINGS = "new_ratings_raw"


def table_path(tables_dir: str, name: str) -> str:
    """Path of delivered table ``name`` inside ``tables_dir``: its Parquet file, or
    its CSV file where that is what was delivered."""
    parquet, csv = (f"{tables_dir.rstrip('/')}/{name}.{suffix}" for suffix in ("parquet", "csv"))
    spark = SparkSession.active()
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_movies(spark, table_path(tables_dir, MOVIES))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ratings(spark, table_path(tables_dir, RATINGS))


def new_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ratings(spark, table_path(tables_dir, NEW_RATINGS))


def typed_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated.typed_silver(movies(spark, tables_dir), ratings(spark, tables_dir))


def untyped_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated.untyped_silver(movies(spark, tables_dir), ratings(spark, tables_dir))


def _unique_view(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


# -- typing and ETL stages ---------------------------------------------------


def movies_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.typed_movies(movies(spark, tables_dir))


def ratings_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.typed_ratings(ratings(spark, tables_dir))


def release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated.with_release_year(movies(spark, tables_dir))


def genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated.genre_rows(movies(spark, tables_dir))


def rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_stats(ratings(spark, tables_dir))


def rating_stats_raw_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_stats_raw_key(ratings(spark, tables_dir))


# -- best film per group (typed curated table) --------------------------------


def best_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_by_year(typed_silver(spark, tables_dir))


def best_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_by_genre(typed_silver(spark, tables_dir))


def best_action_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_action_by_year(typed_silver(spark, tables_dir))


def best_romance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_romance_by_year(typed_silver(spark, tables_dir))


def _typed_view(spark: SparkSession, tables_dir: str) -> str:
    view = _unique_view("curated_movies")
    register_view(typed_silver(spark, tables_dir), view)
    return view


def best_by_year_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_by_year_sql(spark, _typed_view(spark, tables_dir))


def best_by_genre_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_by_genre_sql(spark, _typed_view(spark, tables_dir))


def best_action_by_year_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_action_by_year_sql(spark, _typed_view(spark, tables_dir))


def best_romance_by_year_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_romance_by_year_sql(spark, _typed_view(spark, tables_dir))


def best_by_genre_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_by_genre_year(typed_silver(spark, tables_dir))


def most_rated_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_rated_by_year(typed_silver(spark, tables_dir))


def top_n_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_n_by_year(typed_silver(spark, tables_dir), n=10)


def top_n_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_n_by_genre(typed_silver(spark, tables_dir), n=10)


def top_rated_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_rated_overall(typed_silver(spark, tables_dir), k=20)


def genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_summary(typed_silver(spark, tables_dir))


def year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_summary(typed_silver(spark, tables_dir))


# -- SQL-views curated table ----------------------------------------------------


def _sql_views(spark: SparkSession, tables_dir: str) -> jobs.JobResult:
    return sql_views.sql_views_job(spark, table_path(tables_dir, MOVIES), table_path(tables_dir, RATINGS))


def sql_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated view, after running the four reports over it."""
    result = _sql_views(spark, tables_dir)
    for report in result.reports.values():
        report.write.format("noop").mode("overwrite").save()
    return result.silver


def sql_best_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sql_views(spark, tables_dir).reports["sql_best_by_year"]


def sql_best_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sql_views(spark, tables_dir).reports["sql_best_by_genre"]


def sql_best_action_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sql_views(spark, tables_dir).reports["sql_best_action_by_year"]


def sql_best_romance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sql_views(spark, tables_dir).reports["sql_best_romance_by_year"]


# -- untyped curated table ------------------------------------------------------


def top_rated_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_rated_by_year(untyped_silver(spark, tables_dir))


def top_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_rated_by_genre(untyped_silver(spark, tables_dir))


def top_rated_action_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_rated_action_by_year(untyped_silver(spark, tables_dir))


def top_rated_romance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_rated_romance_by_year(untyped_silver(spark, tables_dir))


def listing_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_by_year(untyped_silver(spark, tables_dir))


def listing_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_by_genre(untyped_silver(spark, tables_dir))


def listing_action_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_action_by_year(untyped_silver(spark, tables_dir))


def listing_romance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_romance_by_year(untyped_silver(spark, tables_dir))


# -- stored jobs ----------------------------------------------------------------


def typed_etl_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "typed_etl_job")
    result = jobs.typed_etl_job(
        spark,
        table_path(tables_dir, MOVIES),
        table_path(tables_dir, RATINGS),
        out,
        view=_unique_view("curated_movies"),
    )
    return result.silver


def untyped_notebook_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "untyped_notebook_job")
    result = jobs.untyped_notebook_job(
        spark,
        table_path(tables_dir, MOVIES),
        table_path(tables_dir, RATINGS),
        out,
        view=_unique_view("curated_movies_text"),
    )
    return result.silver


def publish_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the raw tables and the typed curated table as movies_raw, ratings_raw
    and silver, and report their columns."""
    tables = {
        MOVIES: movies(spark, tables_dir),
        RATINGS: ratings(spark, tables_dir),
        "silver": typed_silver(spark, tables_dir),
    }
    return publish.publish_tables(spark, tables)


def research_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ratings for researchers as table research_release, in place of an earlier
    release: only users and films with enough ratings, users under random numbers."""
    return publish.publish_table(research.research_release(ratings(spark, tables_dir)), "research_release")


# -- catalog --------------------------------------------------------------------


def silver_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_schema(spark, typed_silver(spark, tables_dir))


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(typed_silver(spark, tables_dir), 10)


# -- validation and profiling ---------------------------------------------------


def _validate_and_store(spark: SparkSession, tables_dir: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or new_run_dir(spark, "ratings_validation")
    clean, quarantine = f"{out}/clean", f"{out}/quarantine"
    quality.split_and_store_ratings(
        ratings(spark, tables_dir), movies(spark, tables_dir), clean, quarantine
    )
    return clean, quarantine


def ratings_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    _, quarantine = _validate_and_store(spark, tables_dir, out_dir)
    return read_parquet(spark, quarantine)


def ratings_validated_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    clean, _ = _validate_and_store(spark, tables_dir, out_dir)
    return read_parquet(spark, clean)


def movies_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'movies_quarantine')}/flagged"
    write_parquet(quality.movies_flaws(movies(spark, tables_dir)), path)
    return read_parquet(spark, path)


def ratings_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_dedup(ratings(spark, tables_dir))


def late_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_rows(ratings(spark, tables_dir), new_ratings(spark, tables_dir))


def rerated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rerated_pairs(ratings(spark, tables_dir), new_ratings(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rating_histogram(ratings(spark, tables_dir))


def rating_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rating_text_profile(ratings(spark, tables_dir))


def id_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.id_text_variants(movies(spark, tables_dir), ratings(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unrated_movies(movies(spark, tables_dir), ratings(spark, tables_dir))


def genre_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.genre_vocabulary(movies(spark, tables_dir))


def silver_sample(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """A one-percent random sample of the stored typed curated table; the same
    deliveries and seed give the same rows, however the table is laid out."""
    out = new_run_dir(spark, "silver_sample")
    result = jobs.typed_etl_job(
        spark, table_path(tables_dir, MOVIES), table_path(tables_dir, RATINGS), out,
        view=_unique_view("curated_movies"), run_reports=False,
    )
    return hashed_sample(result.silver, 0.01, seed)


# -- refresh jobs -----------------------------------------------------------------


def silver_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored typed curated table after folding in the later delivery."""
    store = f"{new_run_dir(spark, 'silver_refresh_job')}/curated"
    refresh.create_curated_store(spark, store, movies(spark, tables_dir), ratings(spark, tables_dir))
    table = refresh.merge_delivery_into_curated(
        spark, store, movies(spark, tables_dir), new_ratings(spark, tables_dir),
        delivery=table_path(tables_dir, NEW_RATINGS),
    )
    return refresh.curated_silver(table)


def rating_stats_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored per-film figures after merging the later delivery."""
    store = f"{new_run_dir(spark, 'rating_stats_refresh')}/curated"
    refresh.create_curated_store(spark, store, None, ratings(spark, tables_dir))
    table = refresh.merge_delivery_into_curated(
        spark, store, None, new_ratings(spark, tables_dir),
        delivery=table_path(tables_dir, NEW_RATINGS),
    )
    return refresh.curated_stats(table)


def ratings_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid rating per (user, film) after upserting the later delivery."""
    store = f"{new_run_dir(spark, 'ratings_upsert_latest')}/latest"
    refresh.create_latest_store(spark, store, ratings(spark, tables_dir))
    table = refresh.upsert_latest(
        spark, store, new_ratings(spark, tables_dir), delivery=table_path(tables_dir, NEW_RATINGS)
    )
    return refresh.latest_ratings(table)


# -- streaming jobs ---------------------------------------------------------------


def _ratings_stream(spark: SparkSession, tables_dir: str, name: str = RATINGS) -> DataFrame:
    return streams.read_ratings_stream(spark, streams.single_file_glob(table_path(tables_dir, name)))


def _target(spark: SparkSession, job: str) -> streams.StreamTarget:
    out = new_run_dir(spark, job)
    return streams.StreamTarget(table=f"{out}/table", checkpoint=f"{out}/checkpoint")


def streaming_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _target(spark, "streaming_rating_stats")
    streams.start_rating_stats(_ratings_stream(spark, tables_dir), target).awaitTermination()
    return streams.stored_rating_stats(spark, target)


def streaming_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _target(spark, "streaming_silver")
    streams.start_curated(
        _ratings_stream(spark, tables_dir), movies(spark, tables_dir), target
    ).awaitTermination()
    return streams.stored_curated(spark, target)


def streaming_best_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _target(spark, "streaming_best_by_year")
    streams.start_curated(
        _ratings_stream(spark, tables_dir), movies(spark, tables_dir), target, board_group="year"
    ).awaitTermination()
    return streams.stored_board(spark, target, "year")


def streaming_best_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _target(spark, "streaming_best_by_genre")
    streams.start_curated(
        _ratings_stream(spark, tables_dir), movies(spark, tables_dir), target, board_group="genre"
    ).awaitTermination()
    return streams.stored_board(spark, target, "genre")


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "streaming_quarantine")
    streams.start_quarantine(
        _ratings_stream(spark, tables_dir),
        movies(spark, tables_dir),
        clean_path=f"{out}/clean",
        quarantine_path=f"{out}/quarantine",
        checkpoint=f"{out}/checkpoint",
    ).awaitTermination()
    return read_parquet(spark, f"{out}/quarantine").select(*RATINGS_COLUMNS, "reason")


def streaming_trending_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly board of films whose ratings suddenly rise, after all ratings have streamed in."""
    target = _target(spark, "streaming_trending_films")
    trending.start_trending(_ratings_stream(spark, tables_dir), target).awaitTermination()
    return trending.stored_trending(spark, target)


def streaming_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _target(spark, "streaming_upsert_latest")
    refresh.create_latest_store(spark, f"{target.table}/history", ratings(spark, tables_dir))
    streams.start_upsert_latest(_ratings_stream(spark, tables_dir, NEW_RATINGS), target).awaitTermination()
    return streams.stored_latest(spark, target)


# -- estimates and the rating model ------------------------------------------------


def approx_distinct_raters_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.distinct_raters(ratings(spark, tables_dir))


def approx_median_rating_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.median_score_by_genre(movies(spark, tables_dir), ratings(spark, tables_dir))


def approx_most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.most_rated(ratings(spark, tables_dir), k=20)


def rating_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the bias model on the history, store it, reload it and score the
    later delivery's valid rows whose user and film were seen in training."""
    model_path = f"{new_run_dir(spark, 'rating_prediction_model')}/model"
    training = stats.valid_ratings(ratings(spark, tables_dir), require_time=False)
    rating_model.fit_bias_model(training).save(model_path)
    model = rating_model.BiasModel.load(spark, model_path)
    later = stats.valid_ratings(new_ratings(spark, tables_dir), require_time=False)
    return model.predict(later).select("user_id", "movie_id", "rating", "prediction")


def top10_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user of the history, the ten catalogue films they have not
    rated that the bias model (fitted on the history) scores highest."""
    history = ratings(spark, tables_dir)
    model = rating_model.fit_bias_model(stats.valid_ratings(history, require_time=False))
    rated = history.select(
        int64("userId").alias("user_id"), int32("movieId").alias("movie_id")
    ).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    films = quality.catalogue_ids(movies(spark, tables_dir))
    users = history.select(int64("userId").alias("user_id"))
    return recommend.recommend_unrated(model, films, rated, k=10, users=users)


# -- added reports --------------------------------------------------------------


def best_by_year_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_by_year_weighted(typed_silver(spark, tables_dir), min_votes=10.0)


def rating_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.monthly_activity(ratings(spark, tables_dir))


def monthly_film_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_film_chart(ratings(spark, tables_dir))


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_genre_profile(movies(spark, tables_dir), ratings(spark, tables_dir))


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film, the ten films that the same users score most alike."""
    return similarity.similar_films(ratings(spark, tables_dir))


def near_equal_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of the same year that differ by one or two letters."""
    return titles.near_equal_titles(movies(spark, tables_dir))


def rating_against_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating of the history beside the film's average at that moment."""
    return activity.ratings_against_average(ratings(spark, tables_dir))


def rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's rating sessions over both deliveries."""
    return activity.rating_sessions(ratings(spark, tables_dir).union(new_ratings(spark, tables_dir)))


def rating_floods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's periods of steady pace, so that sudden floods of ratings stand out."""
    return floods.rating_floods(ratings(spark, tables_dir))


def films_liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sets of films that many of the same users like."""
    return liked_together.films_liked_together(ratings(spark, tables_dir))


def reliable_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's weight by how well their scores agree with those of other reliable users."""
    return reliability.reliable_raters(ratings(spark, tables_dir))


def raters_by_genre_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that genres and years reach. Each delivery adds its stored sketches; the
    report reads only those."""
    sketches = f"{new_run_dir(spark, 'raters_by_genre_and_year')}/sketches"
    for delivery in (ratings(spark, tables_dir), new_ratings(spark, tables_dir)):
        reach.rater_sketches(movies(spark, tables_dir), delivery).write.mode("append").parquet(sketches)
    return reach.raters_by_genre_and_year(read_parquet(spark, sketches))


def merged_film_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_films.merged_film_stats(movies(spark, tables_dir), ratings(spark, tables_dir))
