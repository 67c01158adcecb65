"""Packing pieces into sequences with a grouping genetic algorithm.

The pieces are dealt into blocks, and every block is evolved on several islands.
An individual is a set of bins. Crossover injects whole well-filled bins of one
parent into the other, removes the bins that hold the same pieces, and puts the
displaced pieces where they fit best. Between epochs each island's best individual
migrates to the next island. A block's least-filled sequence is given up and its
pieces compete again among those of the other blocks, so the waste does not grow
with the number of blocks.

A null text counts as empty and takes one token, its end. Repeated rows are packed
separately; an empty table gives no sequences.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, read_table, stored, unpacked
from marquee.llm.tokens import MAX_TOKENS, token_pieces

BLOCK_PIECES = 2000
BLOCK_SEQUENCES = 8  # that the tokens of a block fill at least, on average
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6

Bins = list[list[int]]


def best_fit(lengths: list[int], items: Iterable[int], bins: Bins, capacity: int) -> Bins:
    """Put each item into the bin it fills best, or into a new one."""
    by_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set when a bin with s tokens of space exists
    for b in bins:
        space = capacity - sum(lengths[i] for i in b)
        by_space[space].append(b)
        spaces |= 1 << space
    for i in items:
        fitting = spaces >> lengths[i]
        if fitting:
            space = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
            b.append(i)
        else:
            space, b = capacity, [i]
        space -= lengths[i]
        by_space[space].append(b)
        spaces |= 1 << space
    return [b for level in by_space for b in level]


def fitness(lengths: list[int], bins: Bins, capacity: int) -> tuple[int, float]:
    """Fewer bins first; then unevenly filled ones, which leave more useful space."""
    return -len(bins), sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(lengths: list[int], one: Bins, other: Bins, capacity: int, rng: random.Random) -> Bins:
    """``one`` with about half of the best-filled bins of ``other`` injected."""
    ranked = sorted(other, key=lambda b: -sum(lengths[i] for i in b))
    injected = [list(b) for b in ranked[: max(1, len(ranked) // 2)] if rng.random() < 0.5] or [list(ranked[0])]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in one:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(lengths, displaced, injected + kept, capacity)


def evolve(lengths: list[int], start: list[Bins], capacity: int, seed: int, generations: int = GENERATIONS) -> Bins:
    """The best packing found from ``start`` (may be empty) on one island; stops
    early at the number of bins that the total length needs at least."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    falling = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    people = list(start) or [best_fit(lengths, falling, [], capacity)]
    score = lambda bins: fitness(lengths, bins, capacity)
    if min(map(len, people)) > least:
        while len(people) < POPULATION:
            noisy = sorted(falling, key=lambda i: -lengths[i] * rng.uniform(0.7, 1))
            people.append(best_fit(lengths, noisy, [], capacity))
    for _ in range(generations):
        people.sort(key=score, reverse=True)
        if len(people[0]) <= least:
            break
        one, other = rng.sample(people[: max(2, POPULATION // 2)], 2)
        people[-1] = crossover(lengths, one, other, capacity, rng)
    return max(people, key=score)


def _island(capacity: int, level: int, epoch: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """One epoch of one island: the individuals that came in, by ``origin`` (-1:
    pieces not packed yet), in; the best individual out."""

    def epoch_of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, isle = int(key[0]), int(key[1])
        own = rows.drop_duplicates("number").sort_values("number")
        place = {n: i for i, n in enumerate(own["number"])}
        start: list[Bins] = []
        for _, individual in rows[rows["origin"] >= 0].sort_values(["origin", "number"]).groupby("origin"):
            groups: dict[int, list[int]] = {}
            for n, b in zip(individual["number"], individual["bin"], strict=True):
                groups.setdefault(b, []).append(place[n])
            start.append(list(groups.values()))
        best = evolve(own["length"].tolist(), start, capacity, hash((level, epoch, block, isle)))
        bin_of = [0] * len(own)
        for b, members in enumerate(best):
            for i in members:
                bin_of[i] = b
        return own[["number", "length"]].assign(block=block, island=isle, origin=isle, bin=bin_of, bins=len(best))

    return epoch_of


def _packed_blocks(pieces: DataFrame, capacity: int, level: int) -> DataFrame:
    """Columns number, length, block, bin: the best island's packing of each block."""
    islands = pieces.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    individuals = islands.select("*", F.lit(-1).alias("origin"), F.lit(-1).alias("bin"))
    schema = "number long, length long, block long, island int, origin int, bin int, bins int"
    for epoch in range(EPOCHS):
        grouped = individuals.groupBy("block", "island")
        evolved = stored(grouped.applyInPandas(_island(capacity, level, epoch), schema), "packing")
        elite = evolved.withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int"))
        individuals = evolved.union(elite).drop("bins")
    winner = evolved.groupBy("block").agg(F.min(F.struct("bins", "island"))["island"].alias("island"))
    return evolved.join(winner, ["block", "island"]).select("number", "length", "block", "bin")


def pack(pieces: DataFrame, capacity: int = MAX_TOKENS) -> DataFrame:
    """Assign pieces to as few sequences of at most ``capacity`` tokens as it can.

    ``pieces`` is a stored table with columns number (unique) and length (1 to
    ``capacity``). Returns number, sequence_id and offset; the offsets of a
    sequence are gapless from 0.
    """
    left = pieces.where(F.col("length") < capacity).select("number", "length")
    full = pieces.where(F.col("length") == capacity)
    done = [full.select("number", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    size = lambda pieces: pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    (count, tokens), level = size(left), 0
    while count:
        # Since a block gives up one sequence, at most one in BLOCK_SEQUENCES of the
        # tokens is left for the next level, however short the pieces are.
        blocks = max(1, min(-(-count // BLOCK_PIECES), tokens // (BLOCK_SEQUENCES * capacity)))
        dealt = left.withColumn("block", F.pmod(F.xxhash64("number", F.lit(level)), F.lit(blocks)))
        packed = stored(_packed_blocks(dealt, capacity, level), "packing")
        sequence = F.lit(level << 56) + F.col("block") * (1 << 24) + F.col("bin")
        # A sequence holds at most ``capacity`` pieces, so this window is bounded.
        before = "sum(length) over (partition by block, bin order by number rows unbounded preceding) - length"
        placed = packed.select("number", "block", "bin", sequence.alias("sequence_id"), F.expr(before).alias("offset"))
        if blocks == 1:
            done.append(placed.select("number", "sequence_id", "offset"))
            break
        fill = packed.groupBy("block", "bin").agg(F.sum("length").alias("fill"))
        given_up = fill.groupBy("block").agg(F.min(F.struct("fill", "bin"))["bin"].alias("bin"))
        done.append(placed.join(given_up, ["block", "bin"], "left_anti").select("number", "sequence_id", "offset"))
        left = stored(packed.join(given_up, ["block", "bin"], "left_semi").select("number", "length"), "packing")
        (count, tokens), level = size(left), level + 1
    placed = done[0]
    for part in done[1:]:
        placed = placed.union(part)
    return placed


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = MAX_TOKENS) -> DataFrame:
    """Training sequences of all ``docs``: sequence_id, length, ids (little-endian
    unsigned 16-bit numbers, for vocabularies of up to 65,536 tokens) and doc_ids,
    the document of each piece in order."""
    pieces = stored(
        token_pieces(docs.select("doc_id", "text"), tokenizer_path, capacity, id_bytes=2).withColumn(
            "number", F.monotonically_increasing_id()
        ),
        "packing",
    )
    part = F.struct("offset", "ids", F.col(ROW)["doc_id"].alias("doc_id"))
    return (
        pieces.join(pack(pieces, capacity), "number")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(part)).alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
        .withColumn("ids", F.unhex("ids"))
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies among the packed sequences, with a
    CRC-32 of its ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = stored(
        token_pieces(docs, tokenizer_path)
        .withColumns({"ids_crc32": F.crc32("ids"), "number": F.monotonically_increasing_id()})
        .drop("ids"),
        "packing",
    )
    placed = pieces.join(pack(pieces), "number")
    return unpacked(
        placed, **{c: F.col(c) for c in ("piece", "start", "length", "ids_crc32", "sequence_id", "offset")}
    )
