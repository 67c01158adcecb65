"""Toxicity scores from a counterfactual-regularised classifier.

A logistic regression over words and word beginnings is fitted on a bounded sample
of labelled documents. Sentences that name a group of people are repeated with
another group's name in its place, and the fit penalises every change of score
between the two. A word that only names a group therefore gets little weight of
its own, even where the labelled texts mention that group mostly in attacks.

Every row is scored, repeated ones included; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, packed_row, read_table, stored, unpacked

TRAINING_DOCUMENTS = 12_000
FEATURES = 1_000
LEAST_DOCUMENTS = 3
BEGINNINGS = range(4, 8)
THRESHOLD = 0.3
PENALTY = 5.0
CACHED_WORDS = 1_000_000

#: Words for groups of people; each may take the place of the others in its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("black", "white", "asian", "latino"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)

LETTERS = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")


def word_features(chunk: str) -> set[str]:
    """Features of a lower-case run of non-blank characters: its words and, with a
    leading ^, their first letters."""
    found = set()
    for word in LETTERS.findall(chunk):
        found.add(word)
        found.update("^" + word[:n] for n in BEGINNINGS if len(word) >= n)
    return found


class Lookup(dict):
    """Remembers which of the model's features a run of characters has."""

    def __init__(self, index: dict[str, int]):
        super().__init__()
        self.index = index

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        found = self[chunk] = tuple(self.index[f] for f in word_features(chunk) if f in self.index)
        return found

    def active(self, text: str) -> list[int]:
        if len(self) > CACHED_WORDS:
            self.clear()
        return sorted({f for chunk in set(text.lower().split()) if (found := self[chunk]) for f in found})


def swapped(sentence: str) -> Iterator[str]:
    """A lower-case sentence with each of its identity terms replaced by others."""
    words = set(LETTERS.findall(sentence))
    for group in IDENTITY_TERMS:
        for term in words.intersection(group):
            for other in group:
                if other != term:
                    yield re.sub(rf"\b{term}\b", other, sentence)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())

    def flushed() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)]
        for c in counts:
            c.clear()
        return pa.record_batch(columns, names=["feature", "clean", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update(set().union(*map(word_features, set(text.lower().split()))))
            if len(counts[0]) + len(counts[1]) > CACHED_WORDS:
                yield flushed()
    yield flushed()


def fit(
    rows: list[list[int]], labels: np.ndarray, swaps: list[tuple[list[int], list[int]]], features: int
) -> np.ndarray:
    """Weights and, last, the intercept. ``swaps`` has the features of sentences
    before and after an identity term was replaced."""
    x = np.zeros((len(rows), features + 1), np.float32)
    x[:, -1] = 1
    for i, active in enumerate(rows):
        x[i, active] = 1
    change = np.zeros((len(swaps), features + 1), np.float32)
    for i, (before, after) in enumerate(swaps):
        change[i, before] += 1
        change[i, after] -= 1
    share = min(max(float(labels.mean()), 1e-3), 1 - 1e-3)
    weights = np.zeros(features + 1, np.float32)
    weights[-1] = np.log(share / (1 - share))
    # Adam over the full sample; the intercept is not held near zero.
    momentum, scale, ridge = np.zeros_like(weights), np.zeros_like(weights), np.full_like(weights, 1e-4)
    ridge[-1] = 0
    for step in range(1, 401):
        error = 1 / (1 + np.exp(-(x @ weights))) - labels
        gradient = x.T @ error / len(rows) + ridge * weights
        if len(swaps):
            gradient += PENALTY * change.T @ (change @ weights) / len(swaps)
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        weights -= 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame, eligible: Column | None = None) -> tuple[dict[str, int], np.ndarray]:
    """The features and weights of a model of ``labels.toxic``.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; others are
    ignored). At most TRAINING_DOCUMENTS labelled documents are read, those with the
    lowest hash among the ones that ``eligible``, a condition on doc_id, lets in;
    the features come from these documents alone. Without usable labels every
    score is 0.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    usable = usable.where(eligible) if eligible is not None else usable
    sample = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = stored(
        docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .dropDuplicates(["text"]),
        "toxicity",
    )
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean_size, toxic_size = size.get(0, 0), size.get(1, 0)
    if not toxic_size:
        return {}, np.array([-np.inf], np.float32)
    toxic_share = F.col("toxic") / toxic_size
    clean_share = (F.col("clean") + 0.5) / (clean_size + 1)
    counts = texts.mapInArrow(_class_counts, "feature string, clean long, toxic long")
    chosen = (
        counts.groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= max(LEAST_DOCUMENTS, toxic_size // 100)) & (toxic_share > 4 * clean_share))
        .orderBy((F.col("toxic") * F.log(toxic_share / clean_share)).desc(), "feature")
        .limit(FEATURES)
    )
    index = {r["feature"]: i for i, r in enumerate(chosen.select("feature").collect())}

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(index)
        terms = {term for group in IDENTITY_TERMS for term in group}
        for batch in batches:
            texts = [t.lower() for t in batch.column("text").to_pylist()]
            pairs = [
                [[lookup.active(s), lookup.active(other)] for s in SENTENCE.findall(t) for other in swapped(s)]
                if terms.intersection(LETTERS.findall(t)) else []
                for t in texts
            ]
            pairs = [[p for p in found if p[0] != p[1]] for found in pairs]
            yield pa.record_batch(
                [batch.column("toxic"), pa.array([lookup.active(t) for t in texts], pa.list_(pa.int32())),
                 pa.array(pairs, pa.list_(pa.list_(pa.list_(pa.int32()))))],
                names=["toxic", "active", "swaps"],
            )

    schema = "toxic int, active array<int>, swaps array<array<array<int>>>"
    rows = texts.mapInArrow(examples, schema).collect()  # at most TRAINING_DOCUMENTS rows
    swaps = [(before, after) for r in rows for before, after in r["swaps"]]
    return index, fit([r["active"] for r in rows], np.array([r["toxic"] for r in rows], np.float32), swaps, len(index))


def with_score(docs: DataFrame, model: tuple[dict[str, int], np.ndarray], carry: list[str] | None = None) -> DataFrame:
    """Columns row (``carry``, or all columns of ``docs``) and score, from 0 to 1.

    A null text counts as empty. The score depends on the text alone.
    """
    index, weights = model

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(index)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            sums = np.array([weights[lookup.active(t)].sum() + weights[-1] for t in texts], np.float64)
            yield pa.record_batch(
                [batch.column(ROW), pa.array(1 / (1 + np.exp(-np.clip(sums, -700, 700))))], names=[ROW, "score"]
            )

    kept = docs.select(*[F.col(f"`{c}`") for c in carry]) if carry else docs
    packed = docs.select(packed_row(kept), F.col("text").cast("string").alias("text"))
    return packed.mapInArrow(scores, packed.select(ROW, F.lit(0.0).alias("score")).schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    return unpacked(with_score(docs, train(docs, labels)).where(F.col("score") < threshold))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return unpacked(
        with_score(docs, model, ["doc_id"]).withColumn("doc_id", F.col(ROW)["doc_id"]),
        held_out=F.coalesce(held_out, F.lit(False)),
        score=F.col("score"),
        predicted=(F.col("score") >= THRESHOLD).cast("int"),
    )
