"""Streaming jobs: ratings arrive as several files in several batches, the
job is stopped and restarted, and the stored result still equals the batch
answer over all rows, with nothing lost or counted twice."""

from __future__ import annotations

import os

import pytest

from marquee.operators import quality
from marquee.plans import refresh, reports, runs
from marquee.sources.landed import read_parquet, write_parquet
from marquee.sources.changelog import ChangeLog
from marquee.streaming import ratings as streams
from tests.helpers import collect, normalise, reference_rows


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _land(df, folder, name, parts):
    write_parquet(df.repartition(parts), os.path.join(folder, name))


def _stream(spark, folder):
    return streams.read_ratings_stream(spark, os.path.join(folder, "*", "*.parquet"), max_files_per_trigger=1)


def test_rating_stats_survive_a_restart(spark, tables, scratch):
    source = os.path.join(scratch, "incoming")
    first, second = runs.ratings(spark, tables).randomSplit([0.6, 0.4], seed=11)
    target = streams.StreamTarget(os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint"))
    _land(first, source, "a", 3)
    streams.start_rating_stats(_stream(spark, source), target).awaitTermination()
    _land(second, source, "b", 2)
    streams.start_rating_stats(_stream(spark, source), target).awaitTermination()
    # Running again with nothing new changes nothing.
    streams.start_rating_stats(_stream(spark, source), target).awaitTermination()
    got = normalise(collect(streams.stored_rating_stats(spark, target)))
    assert got == normalise(collect(runs.rating_stats(spark, tables)))


def test_board_and_curated_table_after_batches(spark, tables, scratch):
    source = os.path.join(scratch, "incoming")
    _land(runs.ratings(spark, tables), source, "a", 4)
    target = streams.StreamTarget(os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint"))
    streams.start_curated(_stream(spark, source), runs.movies(spark, tables), target, board_group="year").awaitTermination()
    assert normalise(collect(streams.stored_curated(spark, target))) == normalise(
        collect(runs.typed_silver(spark, tables))
    )
    assert collect(streams.stored_board(spark, target, "year")) == collect(runs.best_by_year(spark, tables))


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    log = ChangeLog(spark, os.path.join(scratch, "log"), ["movieId"])
    first = spark.createDataFrame([(1, 2), (2, 5), (None, 1)], "movieId int, n int")
    second = spark.createDataFrame([(2, 7)], "movieId int, n int")
    log.append(first, 0)
    log.append(second, 1)
    log.append(second, 1)  # replayed after a restart
    assert sorted(collect(log.current()), key=str) == sorted([(1, 2), (2, 7), (None, 1)], key=str)


def test_quarantine_stream_matches_batch_validation(spark, tables, scratch):
    source = os.path.join(scratch, "incoming")
    _land(runs.ratings(spark, tables), source, "a", 3)
    streams.start_quarantine(
        _stream(spark, source), runs.movies(spark, tables),
        clean_path=os.path.join(scratch, "clean"), quarantine_path=os.path.join(scratch, "quarantine"),
        checkpoint=os.path.join(scratch, "checkpoint"),
    ).awaitTermination()
    got = read_parquet(spark, os.path.join(scratch, "quarantine")).select(
        "userId", "movieId", "rating", "timestamp", "reason")
    assert normalise(collect(got)) == normalise(reference_rows(tables, quality.RATINGS_QUARANTINE_REFERENCE_SQL))
    clean = read_parquet(spark, os.path.join(scratch, "clean")).count()
    assert clean + got.count() == runs.ratings(spark, tables).count()


def test_upsert_stream_matches_batch_merge(spark, tables, scratch):
    source = os.path.join(scratch, "incoming")
    _land(runs.new_ratings(spark, tables), source, "a", 3)
    target = streams.StreamTarget(os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint"))
    refresh.create_latest_store(spark, os.path.join(target.table, "history"), runs.ratings(spark, tables))
    streams.start_upsert_latest(_stream(spark, source), target).awaitTermination()
    got = normalise(collect(streams.stored_latest(spark, target)))
    assert got == normalise(reference_rows(tables, refresh.RATINGS_UPSERT_LATEST_REFERENCE_SQL))


def test_genre_board(spark, tables, scratch):
    source = os.path.join(scratch, "incoming")
    _land(runs.ratings(spark, tables), source, "a", 2)
    target = streams.StreamTarget(os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint"))
    streams.start_curated(_stream(spark, source), runs.movies(spark, tables), target, board_group="genre").awaitTermination()
    assert collect(streams.stored_board(spark, target, "genre")) == collect(
        reports.best_by_genre(runs.typed_silver(spark, tables))
    )


def test_compacted_logs_give_the_same_tables(spark, tables, scratch):
    source = os.path.join(scratch, "incoming")
    _land(runs.ratings(spark, tables), source, "a", 5)
    target = streams.StreamTarget(
        os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint"), compact_every=2
    )
    streams.start_curated(_stream(spark, source), runs.movies(spark, tables), target, board_group="year").awaitTermination()
    stats_log = target.log(spark, streams.STATS, ["movieId"])
    assert stats_log._latest_full() == 4
    assert normalise(collect(streams.stored_rating_stats(spark, target))) == normalise(
        collect(runs.rating_stats(spark, tables))
    )
    assert normalise(collect(streams.stored_curated(spark, target))) == normalise(
        collect(runs.typed_silver(spark, tables))
    )
    assert collect(streams.stored_board(spark, target, "year")) == collect(runs.best_by_year(spark, tables))
