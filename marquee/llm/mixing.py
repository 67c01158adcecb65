"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source is a permuted row of blocks of documents. Its target fixes exactly
how many blocks the mix takes, some of them more than once. The blocks of all
sources are then dealt to output shards by a tree: a node splits the block counts
it holds between its two halves by one draw from the multivariate hypergeometric
distribution, as if all blocks had been shuffled together. Any task can walk the
tree from the root to its own shards, since each node's draw is seeded by its
number. A shard draws the blocks that its counts name, no other shard draws the
same ones, and documents are shuffled inside the shard.

The tree counts blocks by stratum. Up to STRATA sources have one each; where there
are more, such as one per web site, several share a stratum and their blocks are
permuted together, which draws from the same distribution. So no task holds a row
for every source, nor all blocks of one.

An empty table gives an empty mix. Repeated rows count as separate documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, looked_up, packed_row, read_table, stored, unpacked, word_count
from marquee.operators.ranking import global_positions

MAX_REPEATS = 3
BLOCK_DOCUMENTS = 512
SHARD_WORDS = 10_000_000
SHARDS_PER_TASK = 64
STRATA = 1024
RUN_BLOCKS = 4096


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: source, source_size and any others. Sources
    in code-point order, null last, weigh 1, 2, 3, 1, ... and share the words of
    all sources. A target stops at ``max_repeats`` times its source's size and the
    excess goes to the others by weight. Adds position (from 1), weight and target.
    """
    ranked = global_positions(sizes, [F.col("source").asc_nulls_last()])
    weighted = stored(ranked.withColumn("weight", (F.col("position") - 1) % 3 + 1), "mixing")
    most = F.col("source_size") * max_repeats
    words = weighted.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight. Each pass shares what the sources at their limit leave
    # over, which may bring more sources to their limit.
    level, full = 0.0, -1
    while True:
        at_limit = most <= F.lit(level) * F.col("weight")
        found = weighted.agg(
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, most)).alias("held"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
        ).first()
        if found["full"] == full or not found["open"]:
            break
        full, level = found["full"], (words - (found["held"] or 0)) / found["open"]
    return weighted.withColumn("target", F.least(most.cast("double"), F.lit(level) * F.col("weight")))


def with_total_before(rows: DataFrame, key: str, run: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with, as ``name``, the sum of ``value`` over the earlier rows of the same ``key``.

    ``run`` numbers stretches of rows that follow each other under ``order``. A task
    sorts one stretch of a key, or one row per stretch, never all rows of a key.
    """
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("run", run)
    runs = rows.groupBy(key, "run").agg(F.sum(value).alias("run_total"))
    starts = runs.select(key, "run", F.coalesce(F.sum("run_total").over(earlier(key).orderBy("run")), F.lit(0)).alias("run_start"))
    inside = F.coalesce(F.sum(value).over(earlier(key, "run").orderBy(*order)), F.lit(0))
    return (
        rows.withColumn(name, inside)
        .join(starts, [key, "run"])
        .withColumn(name, F.col(name) + F.col("run_start"))
        .drop("run", "run_start")
    )


def shard_counts(counts: list[int], shards: int, low: int, high: int, seed: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, blocks of each source, blocks of each source in earlier shards) for
    the shards from ``low`` up to ``high``; ``counts`` has the blocks of each source."""
    found = []
    stack = [(1, 0, shards, np.array(counts, np.int64), np.zeros(len(counts), np.int64))]
    while stack:
        node, first, end, held, before = stack.pop()
        if end <= low or first >= high:
            continue
        if end - first == 1:
            found.append((first, held, before))
            continue
        middle = (first + end) // 2
        share = int(held.sum()) * (middle - first) // (end - first)
        left = np.random.default_rng([seed, node]).multivariate_hypergeometric(held, share, method="marginals")
        stack.append((2 * node, first, middle, left, before))
        stack.append((2 * node + 1, middle, end, held - left, before + left))
    return found


def _dealt(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """``drawn`` (stratum, source_key, block, copy) with the shard of each block."""
    per_stratum = drawn.groupBy("stratum").agg(F.count("*").alias("blocks"))
    tasks = -(-shards // SHARDS_PER_TASK)

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("stratum")
        low = int(key[0]) * SHARDS_PER_TASK
        strata, counts = rows["stratum"].tolist(), rows["blocks"].tolist()
        return pd.DataFrame(
            [
                (stratum, shard, int(n), int(b))
                for shard, held, before in shard_counts(counts, shards, low, min(shards, low + SHARDS_PER_TASK), seed)
                for stratum, n, b in zip(strata, held, before, strict=True)
                if n
            ],
            columns=["stratum", "shard", "n", "before"],
        )

    quotas = (
        per_stratum.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
        .groupBy("task")
        .applyInPandas(split, "stratum long, shard long, n long, before long")
        .select("stratum", "shard", F.explode(F.expr("sequence(before, before + n - 1)")).alias("place"))
    )
    shuffled = drawn.withColumn("key", F.xxhash64("source_key", "block", "copy", F.lit(seed)))
    order = ["key", "source_key", "block", "copy"]
    permuted = with_total_before(shuffled, "stratum", F.shiftright("key", 52), order, F.lit(1), "place")
    return permuted.join(quotas, ["stratum", "place"])


def mixture(
    docs: DataFrame, size: Column, seed: int = 0, max_repeats: int = MAX_REPEATS, whole: bool = False
) -> DataFrame:
    """What a mix of ``docs`` (doc_id, source and others) takes of each document.

    ``size`` is a document's length in words. Returns row (the input columns),
    size, source_size, target and draws: per copy its number, words and shard; an
    empty list if the mix leaves the document out. A source's words add up to its
    target, rounded; the one document at the end of a source's share is cut short
    to make them so. With ``whole``, that document is taken whole or left out, whichever
    brings the source nearer to its target. The same rows and seed give the same mix.
    """
    rows = docs.select(
        packed_row(docs),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("order"),
    )
    totals = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stored(
        source_targets(totals, max_repeats).select(
            "source_key", "source_size", "target", (F.col("position") % STRATA).alias("stratum"),
            F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("source_blocks"),
        ),
        "mixing",
    )
    block = F.pmod(F.shiftrightunsigned("order", 20), F.col("source_blocks"))
    blocked = looked_up(rows.drop("source"), targets, "source_key").withColumn("block", block)

    sizes = stored(
        blocked.groupBy("stratum", "source_key", "block", "source_size", "target").agg(F.sum("size").alias("block_size")),
        "mixing",
    )
    run = F.floor(F.col("block") / RUN_BLOCKS)
    placed = with_total_before(sizes, "source_key", run, ["block"], F.col("block_size"), "block_start")
    copies = placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).where(
        F.col("copy") * F.col("source_size") + F.col("block_start") < F.round("target")
    )
    words = sizes.agg(F.sum("block_size")).first()[0] or 0
    shards = max(1, -(-words // SHARD_WORDS))
    drawn = _dealt(copies.select("stratum", "source_key", "block", "copy"), shards, seed)
    blocks = placed.select("source_key", "block", "block_start").join(
        drawn.groupBy("source_key", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("copies")),
        ["source_key", "block"],
        "left",
    )
    before = Window.partitionBy("source_key", "block").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("block_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    left = lambda c: F.round("target").cast("long") - c["copy"] * F.col("source_size") - F.col("start")
    words = lambda c: (
        F.when(2 * left(c) >= F.col("size"), F.col("size")).otherwise(0) if whole
        else F.greatest(F.lit(0), F.least("size", left(c)))
    )
    taken = lambda c: F.struct(c["copy"].alias("copy"), words(c).alias("words"), c["shard"].alias("shard"))
    draws = F.filter(F.transform(F.coalesce("copies", F.array()), taken), lambda d: d["words"] > 0)
    return (
        blocked.join(blocks, ["source_key", "block"])
        .withColumn("start", start)
        .select(ROW, "size", "source_size", "target", "order", draws.alias("draws"))
    )


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the drawn copies of ``docs``, shard after shard, shuffled
    inside each shard. Documents stay whole, and their columns unchanged."""
    chosen = mixture(docs, word_count(F.col("text")), seed, whole=True).select(ROW, "order", F.inline("draws"))
    keys = ["shard", F.xxhash64("order", "copy")]
    return unpacked(chosen.repartitionByRange(*keys).sortWithinPartitions(*keys))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, and the output shard of each copy."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    found = mixture(sized, F.col("size"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return found.select(
        F.col(ROW)["doc_id"].alias("doc_id"), "size", "source_size", "target", taken.alias("taken"),
        F.col("draws")["shard"].alias("shards"),
    )
