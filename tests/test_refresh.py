"""Refreshing stored tables with a later delivery: the result equals a build
over both deliveries, reapplying changes nothing, a stop before the commit is
harmless, untouched rows stay as stored, and arrival order does not matter."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import refresh, runs
from tests.helpers import collect, normalise, reference_rows


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "odd")


def test_curated_refresh_is_idempotent_and_equals_a_full_build(spark, tables, scratch):
    store = os.path.join(scratch, "curated")
    movies, ratings, later = (runs.movies(spark, tables), runs.ratings(spark, tables),
                              runs.new_ratings(spark, tables))
    table = refresh.create_curated_store(spark, store, movies, ratings)
    before = collect(refresh.curated_silver(table))
    refresh.merge_delivery_into_curated(spark, store, movies, later, "later")
    once = normalise(collect(refresh.curated_silver(table)))
    version = table.version()
    refresh.merge_delivery_into_curated(spark, store, movies, later, "later")
    assert table.version() == version
    assert normalise(collect(refresh.curated_silver(table))) == once
    assert once == normalise(reference_rows(tables, refresh.SILVER_REFRESH_REFERENCE_SQL))
    stats = normalise(collect(refresh.curated_stats(table)))
    assert stats == normalise(reference_rows(tables, refresh.RATING_STATS_REFRESH_REFERENCE_SQL))
    touched = {r[0] for r in later.select(F.col("movieId").try_cast("int")).distinct().collect()}
    untouched_before = normalise([r for r in before if r[0] not in touched])
    untouched_after = [r for r in once if r[0] not in touched]
    assert untouched_after == untouched_before


def test_stop_before_commit_leaves_previous_version(spark, tables, scratch):
    store = os.path.join(scratch, "curated")
    movies, ratings, later = (runs.movies(spark, tables), runs.ratings(spark, tables),
                              runs.new_ratings(spark, tables))
    table = refresh.create_curated_store(spark, store, movies, ratings)
    expected_before = normalise(collect(refresh.curated_silver(table)))
    # A stopped update: the next layer was written but never committed.
    stale = refresh.curated_silver(table).limit(3).withColumn("rating_count", F.lit(999).cast("bigint"))
    table.parts[refresh.SILVER].append(stale, table.version() + 1)
    assert normalise(collect(refresh.curated_silver(table))) == expected_before
    refresh.merge_delivery_into_curated(spark, store, movies, later, "later")
    assert normalise(collect(refresh.curated_silver(table))) == normalise(
        reference_rows(tables, refresh.SILVER_REFRESH_REFERENCE_SQL)
    )


def test_upsert_latest_ignores_delivery_order(spark, tables, scratch):
    history, later = runs.ratings(spark, tables), runs.new_ratings(spark, tables)
    halves = later.randomSplit([0.5, 0.5], seed=3)
    results = []
    for order in ((0, 1), (1, 0)):
        store = os.path.join(scratch, f"latest-{order[0]}")
        refresh.create_latest_store(spark, store, history)
        for i in order:
            refresh.upsert_latest(spark, store, halves[i], f"half-{i}")
        refresh.upsert_latest(spark, store, halves[order[-1]], f"half-{order[-1]}")
        results.append(normalise(collect(refresh.latest_ratings(refresh.latest_store(spark, store)))))
    assert results[0] == results[1]
    assert results[0] == normalise(reference_rows(tables, refresh.RATINGS_UPSERT_LATEST_REFERENCE_SQL))


def test_layers_compact_without_changing_the_table(spark, tables, scratch):
    store_path = os.path.join(scratch, "latest")
    history, later = runs.ratings(spark, tables), runs.new_ratings(spark, tables)
    refresh.create_latest_store(spark, store_path, history)
    parts = later.randomSplit([0.25, 0.25, 0.25, 0.25], seed=5)
    for i, part in enumerate(parts):
        store = refresh.latest_store(spark, store_path)
        store.compact_every = 2
        refresh.LayeredStore.write_layer(
            store, {refresh.LATEST: refresh.latest_per_pair(refresh.with_origin(part, refresh.FROM_DELIVERY))},
            f"part-{i}",
        )
    store = refresh.latest_store(spark, store_path)
    assert store.version() == 4
    assert store.parts[refresh.LATEST]._latest_full() == 4
    got = normalise(collect(refresh.latest_ratings(store)))
    assert got == normalise(reference_rows(tables, refresh.RATINGS_UPSERT_LATEST_REFERENCE_SQL))
