"""SimHash near-duplicate detection with multi-index hashing.

A text's 64-bit fingerprint has the majority bits of its word shingles' hashes.
Two fingerprints within a few bits of each other must agree almost exactly in at
least one segment of the fingerprint. Each distinct fingerprint is stored once
per segment under that segment's value; every fingerprint looks up a small
Hamming ball around each of its own segment values, and the complete distance of
what it finds is verified. Equal fingerprints are one vertex, so a group of exact
copies costs as much as a single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.tables import ROW, packed_row, read_table, stored, unpacked
from marquee.operators.components import component_roots

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 2


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text; 0 if it holds no word.

    A-Z count as a-z, words are separated by ASCII white space, repeated shingles
    count each time, and a text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns row (the columns of ``docs`` but text) and fingerprint (a long)."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column(ROW), pa.array(found.view(np.int64))], names=[ROW, "fingerprint"])

    packed = docs.select(packed_row(docs.drop("text")), F.col("text").cast("string").alias("text"))
    schema = packed.select(ROW, F.lit(0).cast("long").alias("fingerprint")).schema
    return packed.mapInArrow(fingerprints, schema)


def segment_radii(max_distance: int, segments: int) -> list[int]:
    """How far each segment must be searched so that no pair within
    ``max_distance`` is missed; -1 if it needs no search."""
    radius, more = divmod(max_distance, segments)
    return [radius if i <= more else radius - 1 for i in range(segments)]


def linked_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has one row per distinct value, in column fingerprint.
    """
    width = 64 // segments

    def near(segment: int, radius: int) -> tuple[Column, Column]:
        """The segment's own key, and the keys within ``radius`` bits of it. Of
        two values one has the lower number: only that side need look."""
        bits = width if segment < segments - 1 else 64 - width * segment
        value = F.shiftrightunsigned("fingerprint", width * segment).bitwiseAND(F.lit((1 << bits) - 1))
        ball = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]
        key = lambda v: F.struct(F.lit(segment).alias("segment"), v.alias("value"))
        values = F.transform(F.array(*[F.lit(m).cast("long") for m in ball]), lambda m: value.bitwiseXOR(m))
        return key(value), F.transform(F.filter(values, lambda v: v >= value), key)

    radii = segment_radii(max_distance, segments)
    entries, probes = zip(*[near(i, radius) for i, radius in enumerate(radii) if radius >= 0], strict=True)
    table = fingerprints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*entries)))
    looked_up = fingerprints.select(F.col("fingerprint").alias("a"), F.inline(F.flatten(F.array(*probes))))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        looked_up.join(table, ["segment", "value"])
        .where((F.col("a") != F.col("b")) & (distance <= max_distance))
        .select("a", "b")
    )


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Columns row, fingerprint, root (a fingerprint that stands for the group)
    and component_id."""
    rows = stored(with_fingerprint(docs, shingle_words), "simhash")
    distinct = stored(
        rows.groupBy("fingerprint").agg(F.min(F.col(ROW)["doc_id"]).alias("least_id")), "simhash"
    )
    roots = component_roots(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = stored(
        distinct.join(roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
        ),
        "simhash",
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = stored(rooted.join(least, "root").select("fingerprint", "root", "component_id"), "simhash")
    return rows.join(labels, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The columns of ``docs`` but text, with fingerprint (long) and component_id.

    component_id is the smallest doc_id that can be reached over links between
    fingerprints at most ``max_distance`` bits apart; null if all of them are
    null. Empty and null texts have fingerprint 0 and link like any other. Input
    columns named fingerprint or component_id are replaced.
    """
    return unpacked(
        _grouped(docs, shingle_words, max_distance),
        fingerprint=F.col("fingerprint"),
        component_id=F.col("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    The document with the group's smallest doc_id stays; of several rows with
    that id, one.
    """
    numbered = stored(docs.select(packed_row(docs), F.monotonically_increasing_id().alias("number")), "simhash")
    flat = numbered.select("number", F.col(ROW)["doc_id"].alias("doc_id"), F.col(ROW)["text"].alias("text"))
    member = F.struct(F.col(ROW)["doc_id"].isNull(), F.col(ROW)["doc_id"], F.col(ROW)["number"].alias("number"))
    chosen = (
        _grouped(flat, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min(member)["number"].alias("number"))
        .select("number")
    )
    return unpacked(numbered.join(chosen, "number", "left_semi"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint as 16 hexadecimal digits and its group."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
