"""Folding later ratings deliveries into stored tables.

A stored table here is a commit log plus layers. Layer 0 is built from the
history; every later delivery writes one more layer holding only what it
changed, then appends a commit row naming the delivery. Readers fold the
committed layers. So:

* a delivery costs as much as the films (or rating pairs) it touches, and rows
  of untouched films stay, as stored, in the files they were written to;
* a stop before the commit row lands leaves an uncommitted layer that readers
  ignore and a rerun overwrites;
* a delivery already named in the commit log is skipped, so applying it twice
  changes nothing.

Two stores exist:

* the curated store keeps per-film counts and sums of readable ratings
  (which, unlike means, add up across deliveries) and the typed curated rows
  built from them; a delivery's layer holds the new figures and rebuilt rows
  of the films it touches, and readers take each film's newest layer;
* the latest-ratings store keeps valid ratings with their origin (history or
  later delivery); readers keep each (user, film)'s latest rating, which does
  not depend on the order deliveries arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import (
    reference_float32,
    reference_int32,
    reference_int64,
    reference_on_half_star_scale,
)
from marquee.operators.ranking import top_n_per_group
from marquee.operators.silver import (
    SILVER_COLUMNS,
    typed_silver_from_stats,
    typed_silver_reference_sql,
)
from marquee.operators.stats import (
    merge_sums,
    rating_sums,
    rating_stats_reference_sql,
    stats_from_sums,
    valid_ratings,
)
from marquee.sources.changelog import BATCH, ChangeLog
from marquee.sources.landed import write_parquet
from marquee.sources.snapshots import SnapshotTable
from marquee.sources.storage import new_run_dir

STATS = "stats"
SILVER = "silver"
LATEST = "latest"
HISTORY = "history"

# Origin of a rating in the latest-ratings store: the history it was built
# from, or a later delivery (which wins ties on time).
FROM_HISTORY = 0
FROM_DELIVERY = 1


class LayeredStore:
    """Committed layers of one or more keyed parts under ``path``.

    ``parts`` maps a part name to its key columns, or to (keys, fold) when
    the current rows are not simply the newest layer's rows per key. Every
    ``compact_every``-th layer holds the whole folded part, so reads never
    fold more than that many layers.
    """

    def __init__(self, spark: SparkSession, path: str, parts: dict, compact_every: int = 10):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every
        self.commits = SnapshotTable(spark, self.path)
        self.parts = {}
        for name, spec in parts.items():
            keys, fold = spec if isinstance(spec, tuple) else (spec, None)
            self.parts[name] = ChangeLog(spark, f"{self.path}/{name}", keys, fold)

    def version(self) -> int:
        """Number of the newest committed layer, -1 before the first."""
        return self.commits.version()

    def has_applied(self, delivery: str) -> bool:
        return self.commits.has_applied(delivery)

    def write_layer(self, layer: dict[str, DataFrame], delivery: str) -> None:
        """Write the next layer's parts, then commit it under ``delivery``."""
        number = self.version() + 1
        for name, rows in layer.items():
            self.parts[name].append(rows, number, self.compact_every)
        self.commits.commit({}, delivery)

    def committed(self, name: str) -> DataFrame | None:
        """Committed rows of part ``name`` from its newest full layer on, with
        their layer as ``batch``."""
        return self.parts[name].log(upto=self.version())

    def newest(self, name: str) -> DataFrame | None:
        """Part ``name`` as of the newest commit."""
        rows = self.committed(name)
        return None if rows is None else self.parts[name].fold(rows)


# ---------------------------------------------------------------------------
# Curated store: typed curated table plus per-film counts and sums
# ---------------------------------------------------------------------------


def curated_store(spark: SparkSession, path: str) -> LayeredStore:
    return LayeredStore(spark, path, {STATS: ["movieId"], SILVER: ["movie_id"]})


def _written_sums(ratings_raw: DataFrame) -> DataFrame:
    """Per-film counts and sums, written and read back: a layer uses them more than
    once, and the ratings are read only here."""
    sums = rating_sums(ratings_raw)
    path = new_run_dir(sums.sparkSession, "rating_sums")
    write_parquet(sums, path)
    return sums.sparkSession.read.schema(sums.schema).parquet(path)


def create_curated_store(
    spark: SparkSession, path: str, movies_raw: DataFrame | None, ratings_raw: DataFrame,
    delivery: str = HISTORY,
) -> LayeredStore:
    """Build the curated store's first layer from the catalogue and the
    ratings history. Nothing is done if ``delivery`` is already recorded.
    Without a catalogue the store holds the films' figures alone."""
    store = curated_store(spark, path)
    if store.has_applied(delivery):
        return store
    if movies_raw is None:
        store.write_layer({STATS: rating_sums(ratings_raw)}, delivery)
    else:
        sums = _written_sums(ratings_raw)
        silver = typed_silver_from_stats(movies_raw, stats_from_sums(sums))
        store.write_layer({STATS: sums, SILVER: silver.select(*SILVER_COLUMNS)}, delivery)
    return store


def merge_delivery_into_curated(
    spark: SparkSession, path: str, movies_raw: DataFrame | None, delivery_raw: DataFrame, delivery: str
) -> LayeredStore:
    """Fold a ratings delivery into the curated store, as if it had been part
    of the ratings the store was built from.

    The layer holds, for the films the delivery touches, their new counts and
    sums and their rebuilt curated rows (films rated only in the delivery
    appear). All other films keep their stored rows. A store built without a
    catalogue is refreshed without one.
    """
    store = curated_store(spark, path)
    if store.has_applied(delivery):
        return store
    stored = store.newest(STATS)
    if stored is None:
        raise ValueError(f"no curated store at {path}; create it first")
    delta = _written_sums(delivery_raw)
    keys = delta.select(F.col("movieId").alias("_touched"))
    previous = stored.join(keys, stored["movieId"].eqNullSafe(keys["_touched"]), "left_semi")
    figures = merge_sums(previous, delta)
    layer = {STATS: figures}
    if movies_raw is not None:
        layer[SILVER] = typed_silver_from_stats(movies_raw, stats_from_sums(figures)).select(*SILVER_COLUMNS)
    store.write_layer(layer, delivery)
    return store


def curated_silver(store: LayeredStore) -> DataFrame:
    """The stored typed curated table, in its column order."""
    return store.newest(SILVER).select(*SILVER_COLUMNS)


def curated_stats(store: LayeredStore) -> DataFrame:
    """The stored per-film count and mean (NULL id one group)."""
    return stats_from_sums(store.newest(STATS))


# ---------------------------------------------------------------------------
# Latest valid rating per (user, film)
# ---------------------------------------------------------------------------

LATEST_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the greatest rated_at; on equal times a
    later delivery beats the history; remaining ties take the greatest rating.

    The ranking keeps one row per pair in every task before the shuffle, so a
    pair repeated many times never gathers in one task.
    """
    order = [
        F.col("rated_at").desc(),
        F.col("origin").desc(),
        F.col("rating").desc(),
    ]
    return top_n_per_group(rows, ["user_id", "movie_id"], order, n=1)


def with_origin(ratings_raw: DataFrame, origin: int) -> DataFrame:
    """Valid rows of a delivery tagged with their ``origin``."""
    return valid_ratings(ratings_raw).withColumn("origin", F.lit(origin))


def latest_store(spark: SparkSession, path: str) -> LayeredStore:
    return LayeredStore(spark, path, {LATEST: (["user_id", "movie_id"], latest_per_pair)})


def create_latest_store(
    spark: SparkSession, path: str, ratings_raw: DataFrame, delivery: str = HISTORY
) -> LayeredStore:
    """Build the latest-ratings store's first layer from the valid rows of the
    history (already reduced to the latest per pair)."""
    store = latest_store(spark, path)
    if not store.has_applied(delivery):
        store.write_layer({LATEST: latest_per_pair(with_origin(ratings_raw, FROM_HISTORY))}, delivery)
    return store


def upsert_latest(
    spark: SparkSession, path: str, delivery_raw: DataFrame, delivery: str
) -> LayeredStore:
    """Merge the valid rows of a delivery into the latest-ratings store by
    (user, film): newer ratings replace stored ones, new pairs are inserted."""
    store = latest_store(spark, path)
    if store.has_applied(delivery):
        return store
    if store.version() < 0:
        raise ValueError(f"no latest-ratings store at {path}; create it first")
    store.write_layer({LATEST: latest_per_pair(with_origin(delivery_raw, FROM_DELIVERY))}, delivery)
    return store


def latest_rows(store: LayeredStore) -> DataFrame:
    """Committed candidate ratings of the store (newest full layer on), with
    their origin."""
    return store.committed(LATEST).drop(BATCH)


def latest_ratings(store: LayeredStore) -> DataFrame:
    """The stored latest ratings: user_id, movie_id, rating, rated_at."""
    return store.newest(LATEST).select(*LATEST_COLUMNS)


# ---------------------------------------------------------------------------
# Reference statements (DuckDB) over movies_raw, ratings_raw, new_ratings_raw
# ---------------------------------------------------------------------------

_BOTH_DELIVERIES = "(SELECT * FROM ratings_raw UNION ALL SELECT * FROM new_ratings_raw)"

SILVER_REFRESH_REFERENCE_SQL = typed_silver_reference_sql(_BOTH_DELIVERIES)

RATING_STATS_REFRESH_REFERENCE_SQL = rating_stats_reference_sql(_BOTH_DELIVERIES)


def _valid_reference(source: str, origin: int) -> str:
    return f"""
SELECT {reference_int64('"userId"')} AS user_id, {reference_int32('"movieId"')} AS movie_id,
       {reference_float32("rating")} AS rating, {reference_int64('"timestamp"')} AS rated_at,
       {origin} AS origin
FROM {source}
"""


RATINGS_UPSERT_LATEST_REFERENCE_SQL = f"""
WITH typed AS ({_valid_reference("ratings_raw", FROM_HISTORY)}
               UNION ALL {_valid_reference("new_ratings_raw", FROM_DELIVERY)})
SELECT user_id, movie_id, rating, rated_at
FROM typed
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
  AND {reference_on_half_star_scale("rating")}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC, origin DESC, rating DESC) = 1
"""
