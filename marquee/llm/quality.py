"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are counted: one on the
documents labelled good, one on all documents. A document's weight is the ratio of
its likelihoods under the two. Adding Gumbel noise to the logarithm and keeping
the highest keys samples documents without replacement in proportion to their
weights.

Repeated rows are weighed separately, with equal keys; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, packed_row, read_table, stored
from marquee.llm.words import WordHashes, pair_hashes
from marquee.operators.ranking import global_positions

BUCKETS = (1 << 16) - 15
MOST_LABELLED = 50_000  # good documents that the target model learns from


def buckets(hashes: WordHashes, text: bytes) -> np.ndarray:
    """The buckets of a text's words and word pairs."""
    one = hashes.of(text)
    return (np.concatenate([one, pair_hashes(one[:-1], one[1:])]) % np.uint64(BUCKETS)).astype(np.int64)


def feature_counts(docs: DataFrame) -> np.ndarray:
    """Counts of each bucket over all texts; tasks send one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                total += np.bincount(buckets(hashes, text.as_py() or b""), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return counts


def resampled(docs: DataFrame, good: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Which documents a sample of ``share`` of all rows keeps.

    ``docs`` and ``good`` have doc_id and text. Returns doc_id, log_weight (natural
    logarithm of the likelihood ratio), key (with noise seeded by doc_id) and kept.
    A null or empty text has log_weight 0.
    """
    target, raw = feature_counts(good), feature_counts(docs)
    prior = (raw + 1) / (raw.sum() + BUCKETS)
    # The raw model smooths the target's: unseen features tell nothing.
    gain = np.log((target + prior * BUCKETS) / (target.sum() + BUCKETS)) - np.log(prior)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch.column("text").cast(pa.binary()))
            weights = [float(gain[buckets(hashes, t)].sum()) for t in texts]
            yield pa.record_batch([batch.column(ROW), pa.array(weights, pa.float64())], names=[ROW, "log_weight"])

    packed = docs.select(packed_row(docs.select("doc_id")), F.col("text").cast("string").alias("text"))
    weighed = packed.mapInArrow(weigh, packed.select(ROW, F.lit(0.0).alias("log_weight")).schema)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(ROW)["doc_id"], F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = stored(
        weighed.select(
            F.col(ROW)["doc_id"].alias("doc_id"), "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("key")
        ),
        "quality",
    )
    placed = global_positions(keyed, [F.col("key").desc(), F.col("doc_id")])
    return placed.select("doc_id", "log_weight", "key", (F.col("position") <= round(share * keyed.count())).alias("kept"))


def quality_sample(spark: SparkSession, tables_dir: str, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Every document's importance weight and whether the sample keeps it; the
    sample's share is that of good documents among the labelled ones. Of those, the
    target model learns from ``most_labelled`` at most, chosen by a hash of their ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where("quality in (0, 1)").select("doc_id", "quality")
    share = labels.agg(F.avg("quality")).first()[0]
    good_ids = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most_labelled)
    good = docs.join(F.broadcast(good_ids), "doc_id", "left_semi")
    return resampled(docs, good, 1.0 if share is None else share)
