"""Removes passages that stand earlier in the corpus already.

A passage is a window of a fixed number of words. Documents are put in order of their
ids and cut into slices. Every window of a slice gets a Rabin-Karp hash, and Spark
gathers the hashes by value to find those that an earlier slice has too. The answer
comes back as one bit for each of the slice's different hashes. With the repeats
inside the slice itself, that tells which windows are repeats; they merge into
intervals of words to remove.

Each slice sends a hash once, however often it has it, so a passage that a third of all
documents share costs a bucket one entry for each slice. On large clusters, raise
``slice_bytes`` to what a task can hold: slices and buckets then stay few.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, packed_row, read_table, unpacked
from marquee.llm.words import WordHashes

WINDOW = 20
SLICE_BYTES = 8_000_000  # of text
LEAST_SLICES = 32
SAMPLED_IDS = 16  # for each slice, to choose its borders
BASE = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The hash of each ``window`` successive word hashes, first to last.

    A hash is the polynomial of its words' hashes in BASE, modulo 2^64. The windows of one text
    differ by the sum of the terms up to their ends, so the cost doesn't depend on
    their length.
    """
    if len(words) < window:
        return np.empty(0, np.uint64)
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    rising = np.multiply.accumulate(np.full(len(words), BASE))
    falling = np.multiply.accumulate(np.full(len(words) - window + 1, inverse))
    until = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(words * rising)])
    return (until[window:] - until[:-window]) * falling


def text_windows(texts: list[bytes], hashes: WordHashes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The window hashes of some texts, the place of each window's first word among all
    their words, and each text's number of words."""
    found = [hashes.of_words(t.split()) for t in texts]
    length = np.array([len(x) for x in found], np.int64)
    ends = np.repeat(np.cumsum(length), length)
    inside = np.arange(len(ends)) + window <= ends
    words = np.concatenate([*found, np.empty(0, np.uint64)])
    start = np.flatnonzero(inside)
    return window_hashes(words, window)[start], start, length


def covered(starts: np.ndarray, words: int, window: int) -> np.ndarray:
    """For each of ``words`` words, whether a window that begins at ``starts`` covers it."""
    steps = np.zeros(words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:-1]) > 0


def intervals(removed: np.ndarray) -> list[dict]:
    """The maximal runs of removed words, as first and last word (from 0)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], removed.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _sliced(docs: DataFrame, slices: int) -> DataFrame:
    """``docs`` (doc_id and others) with the number of their slice, in order of doc_id.

    Borders come from a sample of ids. An id that many rows share fills several
    slices; its rows are spread over them.
    """
    count = max(1, docs.count())
    sampled = docs.select("doc_id").sample(min(1.0, slices * SAMPLED_IDS / count), seed=0).toPandas()["doc_id"]
    borders = np.sort(sampled.to_numpy(np.int64))[:: max(1, len(sampled) // slices)]
    sent = docs.sparkSession.sparkContext.broadcast(borders)  # at most two numbers a slice

    def place(doc_id: pd.Series, number: pd.Series) -> pd.Series:
        low, high = (np.searchsorted(sent.value, doc_id.to_numpy(), side) for side in ("left", "right"))
        return pd.Series(low + number.to_numpy() % (high - low + 1))

    place_of = F.pandas_udf(place, "long")
    return docs.withColumn("slice", place_of("doc_id", F.monotonically_increasing_id()))


def repeated_passages(docs: DataFrame, window: int = WINDOW, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` (doc_id, text and others) without the words of repeated passages.

    A passage of ``window`` words goes if the same words also start earlier: in a
    document with a smaller doc_id, or earlier in the same one. Passages are judged on the
    texts as they come in, so what is removed still counts as earlier text. Words are
    separated by ASCII white space.

    text becomes the words that stay, joined by single spaces; n_words, n_removed and
    removed (first and last word of each interval) are added. A null text counts as
    empty, and a null doc_id as larger than all others. Rows that share a doc_id count
    as different documents in some order. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    largest = F.lit((1 << 63) - 1)
    rows = docs.select(
        packed_row(docs.drop("text")), F.coalesce(F.col("doc_id").cast("long"), largest).alias("doc_id"), text.alias("text")
    )
    total = docs.select(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    slices = LEAST_SLICES + total // slice_bytes
    # Both uses below read the same shuffled texts.
    texts = _sliced(rows, slices)
    width = (1 << 64) // slices + 1  # of a bucket's range of hashes

    def distinct_hashes(table: pa.Table) -> pa.Table:
        hashes = np.unique(text_windows(table["text"].cast(pa.binary()).to_pylist(), WordHashes(), window)[0])
        bucket = hashes // np.uint64(width)
        starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(slices + 1)))
        cut = [h.tobytes() for h in np.split(hashes, starts[1:])] if len(hashes) else []
        return pa.table(
            {"slice": pa.repeat(table["slice"][0], len(cut)), "bucket": pa.array(bucket[starts].astype(np.int64)),
             "hashes": pa.array(cut, pa.binary())}
        )

    def in_earlier_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("slice")
        hashes = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        earlier = np.ones(sum(map(len, hashes)), bool)
        earlier[np.unique(np.concatenate(hashes), return_index=True)[1]] = False
        parts = np.split(earlier, np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table(
            {"slice": table["slice"], "bucket": table["bucket"], "n": pa.array([len(p) for p in parts], pa.int64()),
             "earlier": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())}
        )

    sent = texts.groupBy("slice").applyInArrow(distinct_hashes, "slice long, bucket long, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(in_earlier_slice, "slice long, bucket long, n long, earlier binary")
    schema = rows.selectExpr(
        ROW, "text", "cast(null as long) n_words", "cast(null as long) n_removed",
        "cast(null as array<struct<first: long, last: long>>) removed",
    ).schema
    spans = pa.list_(pa.field("element", pa.struct([("first", pa.int64()), ("last", pa.int64())])))

    def without_repeats(table: pa.Table, answer: pa.Table) -> pa.Table:
        table, answer = table.sort_by("doc_id"), answer.sort_by("bucket")
        words = [t.split() for t in table["text"].cast(pa.binary()).to_pylist()]
        hashes, start, length = text_windows(table["text"].cast(pa.binary()).to_pylist(), WordHashes(), window)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        bits = [
            np.unpackbits(np.frombuffer(e, np.uint8), count=n).astype(bool)
            for e, n in zip(answer["earlier"].to_pylist(), answer["n"].to_pylist(), strict=True)
        ]
        repeated = np.concatenate([*bits, np.empty(0, bool)])[which]
        repeated |= first[which] != np.arange(len(which))
        removed = np.split(covered(start[repeated], int(length.sum()), window), np.cumsum(length)[:-1])
        kept = [b" ".join([w for w, r in zip(ws, rs.tolist(), strict=True) if not r]) if rs.any() else b" ".join(ws)
                for ws, rs in zip(words, removed, strict=True)]
        return pa.table(
            [table[ROW], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(length),
             pa.array([int(r.sum()) for r in removed], pa.int64()),
             pa.array([intervals(r) for r in removed], spans)],
            names=schema.names,
        )

    found = texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(without_repeats, schema)
    return unpacked(found, **{c: F.col(c) for c in schema.names[1:]})


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to earlier text, and a digest of what it keeps."""
    found = repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
