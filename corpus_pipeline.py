"""Prepares a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which ``run``
writes to the shared folder before the next stage reads it. Repeated rows count as separate
documents, an empty table gives no sequences, and further columns are carried along
until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import exact_dedup, mixing, packing, simhash, toxicity
from marquee.llm.tables import read_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a classifier fitted on the ``labels`` table finds toxic. Null texts
    count as empty and stay; without labels nothing is dropped.
    """
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text; null and empty texts count as equal."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-equal texts."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes whole documents, some more than once, so that each source comes near its target.
    Documents without words are left out.
    """
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the token ids of all documents into training sequences; only documents longer
    than a sequence are cut.
    """
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
