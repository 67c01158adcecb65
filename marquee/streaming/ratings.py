"""Structured Streaming jobs over ratings arriving as files.

Ratings land as files in a folder (or match a glob); each job reads them as a
stream with the raw all-text schema, in any order and batch size, against the
static catalogue.

Aggregating jobs keep per-film counts and sums in Spark's checkpointed state
store and emit, per micro-batch, the new totals of the films that batch
touched (update mode). A ``foreachBatch`` sink appends just those changes to
a :class:`~marquee.sources.changelog.ChangeLog`: one folder per batch id,
rewritten if Spark replays the batch after a restart. The stored table is the
newest change per key. Each micro-batch therefore writes as much as it
changed, never the whole table, and no row is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import float32, int32
from marquee.operators import quality
from marquee.operators.silver import (
    SILVER_COLUMNS,
    TYPED_SILVER_REFERENCE_SQL,
    typed_silver_from_stats,
)
from marquee.operators.stats import RATING_STATS_REFERENCE_SQL, stats_from_sums
from marquee.plans import refresh, reports
from marquee.sources.changelog import BATCH, ChangeLog
from marquee.sources.landed import RATINGS_COLUMNS, write_parquet
from marquee.sources.storage import stored

RAW_RATINGS_SCHEMA = "userId string, movieId string, rating string, timestamp string"


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file. File stream sources watch folders or
    glob patterns; this addresses a single delivered file as a source."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_ratings_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw ratings files under ``source`` (a folder or glob) as a stream of
    all-text rows.

    CSV columns are bound by header name: the order comes from the files' header,
    and a later file with another order fails the stream instead of swapping columns.
    """
    schema = RAW_RATINGS_SCHEMA
    if fmt == "csv":
        header = spark.read.option("header", True).option("escape", '"').csv(source).columns
        schema = ", ".join(f"`{name}` string" for name in header)
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("enforceSchema", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).select(*RATINGS_COLUMNS)


def per_film_sums(ratings_stream: DataFrame) -> DataFrame:
    """Running count and sum of readable ratings per integer film id (NULL id
    one group), kept in the streaming state store."""
    typed = ratings_stream.select(
        int32("movieId").alias("movieId"), float32("rating").cast("double").alias("rating")
    )
    return typed.groupBy("movieId").agg(
        F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


@dataclass
class StreamTarget:
    """Where a streaming job keeps its stored tables and its progress, and
    how often (in batches) a change log stores its whole folded table."""

    table: str
    checkpoint: str
    compact_every: int = 10

    def log(self, spark: SparkSession, part: str, keys, fold=None) -> ChangeLog:
        return ChangeLog(spark, f"{self.table}/{part}", keys, fold)


def _run(writer, target: StreamTarget, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", target.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------------------
# Per-film rating figures
# ---------------------------------------------------------------------------

STATS = "stats"
SILVER = "silver"
BOARD = "board"


def start_rating_stats(
    ratings_stream: DataFrame,
    target: StreamTarget,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Keep per-film rating count and mean current in the stored table at
    ``target.table``. Returns the running StreamingQuery."""
    stats_log = target.log(ratings_stream.sparkSession, STATS, ["movieId"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        stats_log.append(batch, batch_id, target.compact_every)

    writer = per_film_sums(ratings_stream).writeStream.outputMode("update").foreachBatch(fold)
    return _run(writer, target, available_now, processing_time)


def stored_rating_stats(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Current per-film count and mean of a :func:`start_rating_stats` job."""
    return stats_from_sums(target.log(spark, STATS, ["movieId"]).current())


# ---------------------------------------------------------------------------
# Curated table and best-film boards
# ---------------------------------------------------------------------------


def start_curated(
    ratings_stream: DataFrame,
    movies_raw: DataFrame,
    target: StreamTarget,
    board_group: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Keep the typed curated table current: each batch logs the per-film
    figures it changed and the rebuilt curated rows of those films.

    With ``board_group`` ("year" or "genre"), also keep a best-film board:
    the groups of the touched films are re-ranked over the current curated
    rows of just those groups, and their board rows are logged; other groups
    keep their rows.
    """
    spark = ratings_stream.sparkSession
    stats_log = target.log(spark, STATS, ["movieId"])
    silver_log = target.log(spark, SILVER, ["movie_id"])
    board_log = target.log(spark, BOARD, [board_group]) if board_group else None

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats_log.append(batch, batch_id, target.compact_every)
            rebuilt = typed_silver_from_stats(movies_raw, stats_from_sums(batch))
            silver_log.append(rebuilt.select(*SILVER_COLUMNS), batch_id, target.compact_every)
            if board_log is not None:
                _log_board(silver_log, board_log, board_group, batch_id, target.compact_every)
        finally:
            batch.unpersist()

    writer = per_film_sums(ratings_stream).writeStream.outputMode("update").foreachBatch(fold)
    return _run(writer, target, available_now, processing_time)


def _log_board(
    silver_log: ChangeLog, board_log: ChangeLog, group: str, batch_id: int, compact_every: int
) -> None:
    """Re-rank the groups of the films this batch touched and log their rows.

    A film's year and genres never change, so restricting the curated log to
    the affected groups keeps every version of the films in those groups.
    """
    log = silver_log.log()
    affected = log.where(F.col("batch") == batch_id).select(group).distinct()
    in_groups = log.join(affected, group, "left_semi")
    board_log.append(
        reports.best_per_group(silver_log.newest(in_groups), group), batch_id, compact_every
    )


def stored_curated(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Current typed curated table of a :func:`start_curated` job."""
    return target.log(spark, SILVER, ["movie_id"]).current().select(*SILVER_COLUMNS)


def stored_board(spark: SparkSession, target: StreamTarget, group: str) -> DataFrame:
    """Current best-film board of a :func:`start_curated` job, in report order."""
    board = target.log(spark, BOARD, [group]).current()
    ordering = F.col(group).desc() if group == "year" else F.col(group).asc()
    return board.select(group, *reports.REPORT_COLUMNS).orderBy(ordering)


# ---------------------------------------------------------------------------
# Validation with a quarantine
# ---------------------------------------------------------------------------


def start_quarantine(
    ratings_stream: DataFrame,
    movies_raw: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Validate ratings as they arrive: failing rows with their first failed
    check go to ``quarantine_path``, passing rows, typed, to ``clean_path``.

    Each batch is written to its own ``batch=<id>`` folder in both places,
    replacing that folder if the batch is replayed, so every row is stored
    exactly once. The two writes classify the batch separately: a file-source
    batch re-reads the same files and the classification is deterministic,
    which measured faster than keeping the classified batch between writes.
    The catalogue's film ids are stored and counted once, when the stream starts.
    """
    lookup = quality.film_lookup(stored(quality.catalogue_ids(movies_raw), "catalogue_ids"))

    def split(batch: DataFrame, batch_id: int) -> None:
        classified = quality.classified_by(lookup, batch)
        write_parquet(quality.quarantined(classified), f"{quarantine_path}/batch={batch_id}")
        write_parquet(quality.validated(classified), f"{clean_path}/batch={batch_id}")

    writer = ratings_stream.select(*RATINGS_COLUMNS).writeStream.foreachBatch(split)
    return _run(writer, StreamTarget(table="", checkpoint=checkpoint), available_now, processing_time)


# ---------------------------------------------------------------------------
# Latest rating per (user, film)
# ---------------------------------------------------------------------------

DELIVERED = "delivered"


def start_upsert_latest(
    ratings_stream: DataFrame,
    target: StreamTarget,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Upsert a later delivery, batch by batch, onto the latest-ratings store
    at ``target.table`` (created beforehand from the history).

    Each batch logs its valid rows; the stored table is the latest valid
    rating per (user, film) over the history and every logged row, which does
    not depend on arrival order.
    """
    spark = ratings_stream.sparkSession
    delivered = target.log(spark, DELIVERED, ["user_id", "movie_id"], refresh.latest_per_pair)

    def fold(batch: DataFrame, batch_id: int) -> None:
        delivered.append(
            refresh.with_origin(batch, refresh.FROM_DELIVERY), batch_id, target.compact_every
        )

    writer = ratings_stream.select(*RATINGS_COLUMNS).writeStream.foreachBatch(fold)
    return _run(writer, target, available_now, processing_time)


def stored_latest(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Current latest ratings of a :func:`start_upsert_latest` job."""
    history = refresh.latest_rows(refresh.latest_store(spark, f"{target.table}/history"))
    logged = target.log(spark, DELIVERED, ["user_id", "movie_id"], refresh.latest_per_pair).log()
    rows = history if logged is None else history.unionByName(logged.drop(BATCH))
    return refresh.latest_per_pair(rows).select(*refresh.LATEST_COLUMNS)


# ---------------------------------------------------------------------------
# Reference statements (DuckDB): once every row has been consumed, each job's
# stored result equals the batch result over the whole delivery.
# ---------------------------------------------------------------------------

STREAMING_RATING_STATS_REFERENCE_SQL = RATING_STATS_REFERENCE_SQL
STREAMING_SILVER_REFERENCE_SQL = TYPED_SILVER_REFERENCE_SQL
STREAMING_BEST_BY_YEAR_REFERENCE_SQL = reports.BEST_BY_YEAR_REFERENCE_SQL
STREAMING_BEST_BY_GENRE_REFERENCE_SQL = reports.BEST_BY_GENRE_REFERENCE_SQL
STREAMING_QUARANTINE_REFERENCE_SQL = quality.RATINGS_QUARANTINE_REFERENCE_SQL
STREAMING_UPSERT_LATEST_REFERENCE_SQL = refresh.RATINGS_UPSERT_LATEST_REFERENCE_SQL
