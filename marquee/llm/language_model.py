"""Language-model scores from a log-frequency Bloom filter.

The filter holds quantised counts of words and word pairs. A count is stored as the
number of its level: the n-gram is inserted once for every level up to it. Probing
the levels in turn until one is missing gives the count back, never too low.

The filter is split by hash into buckets. Their number grows with the text and each
has as many bits as its n-grams need, so the error rate is the same for a corpus of
any size. The n-grams of a text are sent to their buckets and looked up there; no
task needs the whole filter. A bucket also has the exact counts of its words, which
the reference score needs.

The most common words and pairs, a fixed number of them, are known to every task, so
no bucket gathers the documents of a common one. A pair lies in the bucket of its
last word, or, if that word is common, in a bucket of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import in_slices, read_table, stored
from marquee.llm.words import WordHashes, pair_hashes

END = np.uint64(1)  # hash of the token that ends each text
BITS_PER_ENTRY = 16
HASHES = 4
BUCKET_BYTES = 20_000_000  # of text
COMMON = 10_000  # words, and as many pairs
SAMPLED_TEXTS = 4_000  # searched for common words and pairs
SAMPLED_LETTERS = 20_000  # of each of them
SMOOTHING = 50.0
SLICE_TEXTS = 2_500  # that a task works on at once; their places fit 16 bits
SLICE_BYTES = 8_000_000  # of their text


def level_counts(growth: float = 1.2, most: float = 1e15) -> np.ndarray:
    """The least count of each level: 1, 2, 3, ... and then steps of ``growth``."""
    counts = [1]
    while counts[-1] < most:
        counts.append(max(counts[-1] + 1, int(counts[-1] * growth)))
    return np.array(counts, np.float64)


LEVELS = level_counts()


def filter_bits(keys: np.ndarray, level: np.ndarray | int, function: int, bits: int) -> np.ndarray:
    """Which of fewer than 2^32 bits one hash function gives each n-gram at a level."""
    mixed = (keys + np.uint64((function + 1) * 0xD6E8FEB86659FD93 % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
    mixed = (mixed ^ (mixed >> np.uint64(29))) + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed *= np.uint64(0xC4CEB9FE1A85EC53)
    return ((mixed >> np.uint64(32)) * np.uint64(bits)) >> np.uint64(32)


def levels(counts: np.ndarray) -> np.ndarray:
    """The level of each count; 0 for a count of 0."""
    return np.searchsorted(LEVELS, counts, side="right")


def filled(keys: np.ndarray, deep: np.ndarray) -> np.ndarray:
    """A filter that holds each n-gram at its first ``deep`` levels."""
    spread, level = np.repeat(keys, deep), np.arange(deep.sum()) - np.repeat(np.cumsum(deep) - deep, deep)
    held = np.zeros(8 * (1 + BITS_PER_ENTRY * len(spread) // 8), bool)
    for function in range(HASHES):
        held[filter_bits(spread, level, function, len(held))] = True
    return np.packbits(held, bitorder="little")


def probed_levels(bloom: np.ndarray, keys: np.ndarray, block: int = 1 << 15) -> np.ndarray:
    """How many levels of each n-gram the filter holds; 0 if it is unknown. Works
    through blocks of keys that fit the processor's cache."""
    found = np.zeros(len(keys), np.int64)
    bits = 8 * len(bloom)
    for start in range(0, len(keys), block):
        alive, left, level = np.arange(start, min(start + block, len(keys))), keys[start : start + block], 0
        while len(alive) and level < len(LEVELS):
            for function in range(HASHES):
                bit = filter_bits(left, level, function, bits)
                held = (bloom[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                alive, left = alive[held], left[held]
            level += 1
            found[alive] = level
    return found


@dataclass
class Model:
    """What every task needs to score a text, besides the buckets."""

    tokens: int  # training tokens
    distinct: int  # distinct ones
    singles: int  # of them, those seen once
    common: np.ndarray  # hashes of the common words and pairs, sorted
    common_counts: np.ndarray
    buckets: int

    def log_probabilities(self, own: np.ndarray, both: np.ndarray) -> np.ndarray:
        """What each token adds to the log10 probability of its text, from the levels
        of the token and of its pair with the token before it.

        Unknown words are one class with the share of words seen once; pair counts
        are smoothed with the word's own probability. That is divided by the count of
        the token before. A text follows an end and closes with one, so its tokens
        and the tokens before them are the same ones, and each token can bring the
        divisor of the token after it. Counts are rounded down above the line and up
        below it, so that, but for the filter's errors, probabilities add up to at most 1.
        """
        lower = np.concatenate([[0], LEVELS])
        upper = np.concatenate([[0], LEVELS[1:] - 1, LEVELS[-1:]])
        unknown = min(0.5, (self.singles + 1) / (self.tokens + 2))
        single = np.concatenate([[unknown], (1 - unknown) * LEVELS / max(1, self.tokens)])
        together = np.minimum(lower[both], lower[own])
        return np.log10(together + SMOOTHING * single[own]) - np.log10(upper + SMOOTHING)[own]


def tokens_of(texts: pa.Array, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts, of their pairs with the tokens before
    them, and each text's number of tokens. A text's first token follows an end."""
    found = [np.append(hashes.of(t.as_py() or b""), END) for t in texts.cast(pa.binary())]
    words = np.concatenate(found) if found else np.empty(0, np.uint64)
    before = np.concatenate([[END], words[:-1]]).astype(np.uint64)[: len(words)]
    return words, pair_hashes(before, words), np.array([len(x) for x in found], np.int64)


def short_hashes(pairs: np.ndarray) -> np.ndarray:
    """32 bits of each pair's hash. Among the pairs of one bucket two seldom share
    them, far less often than the filter errs."""
    return (pairs >> np.uint64(31)).astype(np.uint32)


def places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash lies among the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _dealt(keys: np.ndarray, buckets: int, *values: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The values cut up by bucket of their key."""
    bucket = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    arrays = [a[order] for a in values]
    for b, start, end in zip(found.tolist(), starts, np.append(starts, len(order))[1:], strict=True):
        yield b, [a[start:end].tobytes() for a in arrays]


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def common_ngrams(texts: DataFrame, most: int = COMMON) -> np.ndarray:
    """Sorted hashes of the most common words of a small sample, ``texts.text``, and
    of the most common pairs that end in one of them."""

    def top(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return keys[np.argsort(-counts, kind="stable")[:most]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        found = [tokens_of(batch.column("text"), hashes)[:2] for batch in batches]
        if found:
            words, pairs = map(np.concatenate, zip(*found, strict=True))
            common = np.sort(top(*np.unique(words, return_counts=True)))
            ending = pairs[places(common, words)[1]]
            common = np.append(common, top(*np.unique(ending, return_counts=True)))
            yield pa.record_batch([pa.array(common.astype(np.int64))], names=["key"])

    text = F.substring(F.col("text").cast("string"), 1, SAMPLED_LETTERS).alias("text")
    found = texts.select(text).repartition(1).mapInArrow(search, "key long").toPandas()
    return np.unique(found["key"].to_numpy(np.int64).astype(np.uint64))


def ngram_counts(texts: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """The buckets of a model of ``texts.text``, one row each.

    words (sorted hashes) and counts are 64-bit arrays, bloom is the bucket's filter;
    common and common_counts are the common words and pairs dealt to it. tokens,
    distinct and singles tell of its words.
    """
    parts = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches, SLICE_BYTES, SLICE_TEXTS):
            words, pairs, _ = tokens_of(batch.column("text"), hashes)
            unique, n = np.unique(words, return_counts=True)
            both, at, m = np.unique(pairs, return_index=True, return_counts=True)
            last, n, m = words[at], n.astype(np.uint32), m.astype(np.uint32)
            home = np.where(places(common, last)[1], both, last)
            shared = places(common, both)[1]
            dealt = (
                _dealt(unique, buckets, unique, n),
                _dealt(home[~shared], buckets, short_hashes(both[~shared]), m[~shared]),
                _dealt(both[shared], buckets, both[shared], m[shared]),
            )
            rows = [
                {"bucket": b, "kind": kind, "keys": keys, "counts": counts}
                for kind, some in enumerate(dealt)
                for b, (keys, counts) in some
            ]
            yield _batch(rows, parts)

    def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        def added(kind: int, width: type) -> tuple[np.ndarray, np.ndarray]:
            own = rows[rows["kind"] == kind]
            keys, place = np.unique(_joined(own["keys"], width), return_inverse=True)
            return keys, np.bincount(place, _joined(own["counts"], np.uint32), len(keys)).astype(np.int64)

        (words, n), (pairs, m), (shared, k) = added(0, np.uint64), added(1, np.uint32), added(2, np.uint64)
        often = places(common, words)[1]
        deep = levels(np.concatenate([n, m]))
        made = {
            "words": words,
            "counts": n,
            "bloom": filled(np.concatenate([words, pairs.astype(np.uint64)]), deep),
            "common": np.concatenate([words[often], shared]),
            "common_counts": np.concatenate([n[often], k]),
        }
        sums = {"tokens": [int(n.sum())], "distinct": [len(words)], "singles": [int((n == 1).sum())]}
        return pd.DataFrame({"bucket": [key[0]]} | {c: [a.tobytes()] for c, a in made.items()} | sums)

    return texts.select(F.col("text").cast("string").alias("text")).mapInArrow(
        partial, "bucket int, kind int, keys binary, counts binary"
    ).groupBy("bucket").applyInPandas(
        total,
        "bucket int, words binary, counts binary, bloom binary, common binary, common_counts binary, "
        "tokens long, distinct long, singles long",
    )


def fit(counts: DataFrame, buckets: int) -> Model:
    """The model of stored ``ngram_counts``."""
    rows = counts.select("common", "common_counts", "tokens", "distinct", "singles").toPandas()
    common, n = _joined(rows["common"], np.uint64), _joined(rows["common_counts"], np.int64)
    order = np.argsort(common)
    return Model(*(int(rows[c].sum()) for c in ("tokens", "distinct", "singles")), common[order], n[order], buckets)


def score(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Scores of ``docs`` (doc_id and text) under the model of ``counts``.

    Returns doc_id, n_tokens, n_known, base_score (every token by its exact count
    plus one) and score (the model's), both log10 probabilities of the text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))  # of bounded size
    # A slice of texts is named by its first text's number. One row has its own sums
    # (doc_ids, absent: whether null, and lengths); the others ask a bucket for the
    # tokens of the texts at ``places``: rare words by hash, common ones by level.
    binary = ["doc_ids", "absent", "lengths", "known", "base", "score", "places", "pairs", "words", "levels"]
    asked = pa.schema([("bucket", pa.int32()), ("slice", pa.int64()), *[(c, pa.binary()) for c in binary]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hashes = Model(**sent.value), WordHashes()
        for batch in in_slices(batches, SLICE_BYTES, SLICE_TEXTS):
            words, pairs, length = tokens_of(batch.column("text"), hashes)
            first, ids = batch.column("number")[0].as_py(), batch.column("doc_id")
            (at, often), (pair_at, shared) = places(model.common, words), places(model.common, pairs)
            shared &= often
            n, own = np.zeros(len(words)), np.zeros(len(words), np.uint8)
            n[often] = model.common_counts[at[often]]
            own[often] = levels(n[often])
            logs = np.zeros(len(words))
            both = levels(model.common_counts[pair_at[shared]])
            logs[shared] = model.log_probabilities(own[shared], both)
            starts = np.cumsum(length) - length
            sums = {
                "known": np.add.reduceat(often.astype(np.int64), starts),
                "base": np.add.reduceat(np.log10(n + 1), starts),
                "score": np.add.reduceat(logs, starts),
                "doc_ids": ids.fill_null(0).to_numpy(),
                "absent": ids.is_null().to_numpy(zero_copy_only=False),
                "lengths": length,
            }
            rows = [{"bucket": first % model.buckets, "slice": first} | {c: a.tobytes() for c, a in sums.items()}]
            place, short = np.repeat(np.arange(len(length), dtype=np.uint16), length), short_hashes(pairs)
            for some, home, name, value in (
                (~often, words, "words", words),
                (often & ~shared, pairs, "levels", own),
            ):
                rows += [
                    {"bucket": b, "slice": first, "places": p, "pairs": s, name: v}
                    for b, (p, s, v) in _dealt(home[some], model.buckets, place[some], short[some], value[some])
                ]
            yield _batch(rows, asked)

    answered = ["slice", *binary[:7]]

    def look_up(rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        """Sums of each slice's texts over the tokens sent to one bucket."""
        model = Model(**sent.value)
        own_sums, rare, often = (rows[rows[c].notna()] for c in ("doc_ids", "words", "levels"))
        tokens = pd.concat([rare, often])
        if tokens.empty:
            return own_sums[answered]
        bloom = _joined(table["bloom"], np.uint8) if len(table) else np.zeros(1, np.uint8)
        words, known, n = _joined(rare["words"], np.uint64), _joined(table["words"], np.uint64), _joined(table["counts"], np.int64)
        at, found = places(known, words)
        count = np.zeros(len(words))
        count[found] = n[at[found]]
        own = np.concatenate([probed_levels(bloom, words), _joined(often["levels"], np.uint8)])
        logs = model.log_probabilities(own, probed_levels(bloom, _joined(tokens["pairs"], np.uint32).astype(np.uint64)))
        # Tokens of one text lie together in each row.
        place = _joined(tokens["places"], np.uint16)
        row = np.repeat(np.arange(len(tokens)), [len(p) // 2 for p in tokens["places"]])
        starts = np.flatnonzero(np.diff((row << 16) + place, prepend=-1))
        ends = np.searchsorted(row[starts], np.arange(len(tokens) + 1))
        count.resize(len(place))
        sums = {
            "places": place[starts],
            "known": np.add.reduceat(count > 0, starts, dtype=np.uint32),
            "base": np.add.reduceat(np.log10(count + 1), starts).astype(np.float32),
            "score": np.add.reduceat(logs, starts).astype(np.float32),
        }
        cut = {c: [a[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)] for c, a in sums.items()}
        return pd.concat([own_sums, tokens.assign(**cut)])[answered]

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        """The scores of one slice's texts."""
        whole = rows["doc_ids"].notna()
        own, rest = rows[whole].iloc[0], rows[~whole]
        ids, length = np.frombuffer(own["doc_ids"], np.int64), np.frombuffer(own["lengths"], np.int64)
        place = _joined(rest["places"], np.uint16)
        known, base, logs = (
            np.frombuffer(own[c], kind) + np.bincount(place, _joined(rest[c], short), len(ids))
            for c, kind, short in (("known", np.int64, np.uint32), ("base", np.float64, np.float32), ("score", np.float64, np.float32))
        )
        return pd.DataFrame(
            {
                "doc_id": pd.arrays.IntegerArray(ids.copy(), np.frombuffer(own["absent"], bool).copy()),
                "n_tokens": length,
                "n_known": known.round().astype(np.int64),
                "base_score": base - length * np.log10(model.tokens + model.distinct + 1),
                "score": logs,
            }
        )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("number"),
        F.col("text").cast("string").alias("text"),
    )
    tokens = texts.mapInArrow(read, "bucket int, slice long, " + ", ".join(f"{c} binary" for c in binary))
    table = counts.select("bucket", "words", "counts", "bloom")
    sums = tokens.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInPandas(
        look_up, "slice long, " + ", ".join(f"{c} binary" for c in binary[:7])
    )
    return sums.groupBy("slice").applyInPandas(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def scored(docs: DataFrame, training: Column) -> DataFrame:
    """``docs`` (doc_id, text) scored by a model of the rows where ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. A null text
    counts as empty: its end is its only token.
    """
    texts = docs.where(training)
    size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()
    buckets = 16 + size[1] // BUCKET_BYTES
    sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size[0] // SAMPLED_TEXTS)) == 0
    counts = stored(ngram_counts(texts, buckets, common_ngrams(texts.where(sampled))), "language_model")
    model = fit(counts, buckets)
    return score(docs, counts, model).withColumn("train_tokens", F.lit(model.tokens).cast("long")).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's scores; a seventh of the documents is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = scored(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
