"""Exact deduplication by sorting the content.

Sampled splitters range-partition the texts, an external sort inside each
partition places equal texts next to each other, and every text is compared in
full with its neighbour. Splitters stay small because the sort key starts with
the text's first characters and its SHA-256 instead of the whole text. The key
ends with the document id, so a text that makes up a third of all rows is spread
over many partitions; the pieces of such a run are joined through a table that
holds at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, packed_row, read_table, stored, unpacked

RUNS_SCHEMA = (
    "doc_id long, text_sha256 string, part int, position long, keep_id long, run_size long, at_edge boolean"
)


def sorted_texts(
    docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None
) -> DataFrame:
    """``docs`` (columns ``doc_id`` and ``text`` and any others) in content order.

    Columns: row, doc_id, body (the normalised text), text_sha256. Within equal
    texts the document to keep comes first.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    body = normalise(body) if normalise else body
    order = F.col("doc_id").desc_nulls_last() if keep == "largest" else F.col("doc_id").asc_nulls_last()
    keys = [F.col("lead"), F.col("text_sha256"), order]
    return (
        docs.select(
            packed_row(docs),
            F.col("doc_id").cast("long").alias("doc_id"),
            body.alias("body"),
        )
        .withColumns({"lead": F.substring("body", 1, 16), "text_sha256": F.sha2("body", 256)})
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )


def starts_run(body: pa.Array, last: pa.Scalar | None) -> np.ndarray:
    """For each text, whether it differs from the text before it."""
    starts = np.ones(len(body), bool)
    if len(body) > 1:
        starts[1:] = ~pc.equal(body[1:], body[:-1]).to_numpy(zero_copy_only=False)
    starts[0] = last is None or not pc.equal(body[0], last).as_py()
    return starts


def _measure_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and size of equal neighbours; holds the ids of one run, never its texts."""
    part, last, first_run = TaskContext.get().partitionId(), None, True
    ids: list[pa.Array] = []
    digest = None

    def finished(at_edge: bool) -> pa.RecordBatch:
        run = pa.concat_arrays(ids)
        n = len(run)
        return pa.record_batch(
            [run, pa.repeat(digest, n), pa.repeat(pa.scalar(part, pa.int32()), n), pa.array(np.arange(n)),
             pa.repeat(run[0], n), pa.repeat(pa.scalar(n, pa.int64()), n), pa.repeat(at_edge, n)],
            names=["doc_id", "text_sha256", "part", "position", "keep_id", "run_size", "at_edge"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        doc_id, body, sha = (batch.column(c) for c in ("doc_id", "body", "text_sha256"))
        starts = np.flatnonzero(starts_run(body, last))
        last = body[len(body) - 1]
        done: list[pa.RecordBatch] = []
        head = int(starts[0]) if len(starts) else len(body)
        if head:
            ids.append(doc_id[:head])
        if len(starts):
            if ids:
                done.append(finished(first_run))
                first_run = False
            # Runs that begin and end in this batch, all at once.
            ends = starts[1:]
            whole = np.diff(starts)
            if len(ends):
                low, high = int(starts[0]), int(starts[-1])
                first = np.repeat(starts[:-1], whole)
                edge = np.zeros(high - low, bool)
                if first_run:
                    edge[: whole[0]] = True
                    first_run = False
                done.append(pa.record_batch(
                    [doc_id[low:high], sha[low:high], pa.repeat(pa.scalar(part, pa.int32()), high - low),
                     pa.array(np.arange(low, high) - first), doc_id.take(pa.array(first)),
                     pa.array(np.repeat(whole, whole)), pa.array(edge)],
                    names=["doc_id", "text_sha256", "part", "position", "keep_id", "run_size", "at_edge"],
                ))
            ids, digest = [doc_id[int(starts[-1]):]], sha[int(starts[-1])]
        yield from done
    if ids:
        yield finished(True)


def duplicate_groups(
    docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None
) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the normalised
    text). ``keep`` is "smallest" or "largest" doc_id. A null text counts as
    empty. A null doc_id stays only if the whole group has none. Of rows that
    repeat the kept id exactly one is kept. An empty table gives an empty result.
    """
    narrow = docs.select("doc_id", "text")
    ordered = sorted_texts(narrow, keep, normalise).select("doc_id", "body", "text_sha256")
    runs = stored(ordered.mapInArrow(_measure_runs, RUNS_SCHEMA), "exact_dedup")
    # Only the first and last run of a partition can go on in another one.
    edges = (
        runs.where("at_edge and position = 0")
        .groupBy("text_sha256")
        .agg(
            F.min("part").alias("first_part"),
            F.min_by("keep_id", "part").alias("first_id"),
            F.sum("run_size").alias("total"),
        )
    )
    return runs.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("at_edge"), F.col("first_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(F.col("at_edge"), F.col("total")).otherwise(F.col("run_size")).alias("group_size"),
        ((F.col("position") == 0) & (~F.col("at_edge") | (F.col("part") == F.col("first_part")))).alias("kept"),
        "text_sha256",
    )


def _first_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, last, opening = TaskContext.get().partitionId(), None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        body = batch.column("body")
        starts = np.flatnonzero(starts_run(body, last))
        last = body[len(body) - 1]
        if not len(starts):
            continue
        opens = np.zeros(len(starts), bool)
        opens[0], opening = opening, False
        taken = pa.array(starts)
        yield pa.record_batch(
            [batch.column(ROW).take(taken), batch.column("text_sha256").take(taken),
             pa.repeat(pa.scalar(part, pa.int32()), len(starts)), pa.array(opens)],
            names=[ROW, "text_sha256", "part", "opens_part"],
        )


def drop_duplicates(
    docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None
) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    The row kept and the treatment of nulls are those of ``duplicate_groups``.
    """
    ordered = sorted_texts(docs, keep, normalise)
    schema = ordered.select(ROW, "text_sha256").withColumns(
        {"part": F.lit(0), "opens_part": F.lit(True)}
    ).schema
    firsts = stored(ordered.select(ROW, "body", "text_sha256").mapInArrow(_first_of_runs, schema), "exact_dedup")
    # A partition's opening text may go on from an earlier partition: at most
    # one such row per partition.
    openings = firsts.where("opens_part").select("text_sha256", F.col("part").alias("open_part"))
    continued = (
        firsts.select("text_sha256", "part")
        .join(F.broadcast(openings), "text_sha256")
        .where("part < open_part")
        .select("text_sha256", F.col("open_part").alias("part"))
        .distinct()
    )
    return unpacked(firsts.join(F.broadcast(continued), ["text_sha256", "part"], "left_anti"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the largest doc_id among the documents of equal text."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"), keep="largest")
