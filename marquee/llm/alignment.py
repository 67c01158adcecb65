"""Alignment of two tokenizers' ids over the same text.

Offsets where tokens of both end cut the tokens into groups. The part of an alignment
that lies in any byte range is a fragment: an open prefix, which goes on from before
the range, closed groups, and an open suffix. Fragments of neighbouring ranges join
into one, and it doesn't matter which neighbours join first. A very long text is
therefore cut into byte ranges that different tasks encode, and the fragments are
joined in a tree. Other texts are one range.

Neither tokenizer has tokens that reach over the start of a run of white space. So the
tokens in a byte range are found by encoding the words around it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, packed_row, read_table, stored, unpacked
from marquee.llm.tokens import BYTE_TABLE

RANGE_BYTES = 32_768
FAN_IN = 8  # fragments that one step joins
BATCH_TEXTS = 1_000
CACHED_WORDS = 300_000
WIDE = 1 << 16  # more than any id
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
#: How byte-level BPE tokenizers split a text before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Fragment:
    """The alignment inside a byte range. Ids are decimal and separated by commas; groups
    look like ``a1,a2|b1`` and are separated by semicolons."""

    cut: bool  # whether tokens of both end together anywhere in the range
    head_a: str  # tokens up to the first such place
    head_b: str
    groups: str
    tail_a: str  # tokens after the last one, or all if there is none
    tail_b: str
    links: bytes  # for each such place the two tokens that end there, as 32-bit a << 16 | b
    n_a: int
    n_b: int

    def whole(self) -> str:
        """The groups of a fragment that is a whole text: its head goes on from nowhere."""
        return _row(";", f"{self.head_a}|{self.head_b}", self.groups) if self.cut else ""


ARROW = {"bool": pa.bool_(), "str": pa.string(), "bytes": pa.binary(), "int": pa.int64()}


def _row(mark: str, *parts: str) -> str:
    return mark.join(filter(None, parts))


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges. Joining is associative."""
    n = {"links": left.links + right.links, "n_a": left.n_a + right.n_a, "n_b": left.n_b + right.n_b}
    a, b = (right.head_a, right.head_b) if right.cut else (right.tail_a, right.tail_b)
    a, b = _row(",", left.tail_a, a), _row(",", left.tail_b, b)
    if not right.cut:
        return Fragment(left.cut, left.head_a, left.head_b, left.groups, a, b, **n)
    if not left.cut:
        return Fragment(True, a, b, right.groups, right.tail_a, right.tail_b, **n)
    groups = _row(";", left.groups, f"{a}|{b}", right.groups)
    return Fragment(True, left.head_a, left.head_b, groups, right.tail_a, right.tail_b, **n)


class Aligner:
    """Aligns a byte-level BPE tokenizer (a) with a SentencePiece model (b)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        bpe = json.loads(tokenizer_json)["model"]
        ids = bpe["vocab"]
        merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in bpe["merges"]]
        letters = {ord(c): b for b, c in BYTE_TABLE.items()}
        ranks = {name.translate(letters).encode("latin-1"): i for name, i in ids.items()}
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if merged != sorted(merged) or max(*ids.values(), len(pieces)) >= WIDE:
            raise ValueError("ids must follow the order of merges and be below 65,536")
        if any(re.search(r"[^▁]▁|.\n|\n.", p) for p in pieces):
            raise ValueError("the SentencePiece model has pieces that reach over the start of a word")
        self.a_sizes = np.zeros(WIDE, np.int64)
        self.a_sizes[list(ranks.values())] = [len(b) for b in ranks]
        self.b_bytes = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        self.b_words: dict[str, list[int]] = {}
        self.marked = [f"{i}{mark}" for mark in ",|;" for i in range(WIDE)]

    def piece_ids(self, text: str) -> list[int]:
        """The SentencePiece ids of a text that starts with white space; remembers words."""
        words = WORD_START.split(text)
        new = list({w for w in words if w not in self.b_words})
        if len(self.b_words) + len(new) > CACHED_WORDS:
            self.b_words, new = {}, list(set(words))
        # The model puts a blank before each text; behind a line end it changes nothing.
        for word, ids in zip(new, self.b.encode(["\n" + w for w in new], num_threads=1), strict=True):
            self.b_words[word] = ids[2:]
        return list(chain.from_iterable(map(self.b_words.__getitem__, words)))

    def fragment(self, text: str, low: int = 0, high: int | None = None) -> Fragment | None:
        """The fragment of those tokens of a text that end after byte ``low`` and not after
        ``high`` (None: the end). The text starts with white space; None if the tokens
        don't give its bytes back."""
        b = self.piece_ids(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != text.encode():
            return None
        # A byte-level tokenizer always gives a text's bytes back.
        a, b = np.array(self.a.encode_ordinary(text), np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        if low or high is not None:
            in_a, in_b = ((ends > low) & (ends <= high) for ends in (a_ends, b_ends))
            a, a_ends, b, b_ends = a[in_a], a_ends[in_a], b[in_b], b_ends[in_b]
        return self.cut(a, a_ends, b, b_ends)

    def cut(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
        """The fragment of some tokens with the offsets of their ends."""
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        in_a, in_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)  # the group of each token
        groups = np.arange(len(cuts) + 1)
        ends_a, ends_b = np.searchsorted(in_a, groups), np.searchsorted(in_b, groups)
        last_a, last_b = ends_a[1:] - 1, ends_b[1:] - 1
        links = (a[last_a].astype("<u4") << 16 | b[last_b].astype("<u4")).tobytes()
        text = lambda ids: ",".join(map(str, ids.tolist()))
        tails = text(a[ends_a[-1] :]), text(b[ends_b[-1] :])
        if not len(cuts):
            return Fragment(False, "", "", "", *tails, links, len(a), len(b))
        heads = text(a[: ends_a[1]]), text(b[: ends_b[1]])
        marked_a, marked_b = a.copy(), b.copy()
        marked_a[last_a] += WIDE
        marked_b[last_b] += 2 * WIDE
        inner_a, inner_b = slice(ends_a[1], ends_a[-1]), slice(ends_b[1], ends_b[-1])
        order = np.argsort(np.concatenate([2 * in_a[inner_a], 2 * in_b[inner_b] + 1]), kind="stable")
        inner = np.concatenate([marked_a[inner_a], marked_b[inner_b]])[order]
        groups = "".join(map(self.marked.__getitem__, inner.tolist()))[:-1]
        return Fragment(True, *heads, groups, *tails, links, len(a), len(b))


@lru_cache(maxsize=1)
def shared_aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(tokenizer_json, piece_model)


def byte_ranges(text: str, size: int) -> Iterator[tuple[int, int, str]]:
    """The parts of a text, with a blank before it, that tasks encode on their own: for
    each ``size`` bytes, where they begin and end inside the words around them, and those words."""
    parts = WORD_START.split(" " + text)
    ends = np.cumsum([len(p.encode()) for p in parts])
    for low in range(0, int(ends[-1]), size):
        high = min(low + size, int(ends[-1]))
        first, last = int(np.searchsorted(ends, low, "right")), int(np.searchsorted(ends, high, "left"))
        start = int(ends[first - 1]) if first else 0
        yield low - start, high - start, "".join(parts[first : last + 1])


def _fragments(rows: DataFrame, models: Broadcast, range_bytes: int) -> DataFrame:
    """A fragment for each of ``rows`` (row, text), all texts of more than one range. Its
    columns are null if the tokens don't give the text's bytes back."""
    rows = rows.withColumn("number", F.monotonically_increasing_id())
    parts = rows.selectExpr("number", "number as at", "number as low", "number as high", "text")
    longest = rows.agg(F.max(F.octet_length("text"))).first()[0] or 0
    names, kinds = [f.name for f in fields(Fragment)], [ARROW[f.type] for f in fields(Fragment)]
    schema = "number long, at long, cut boolean, head_a string, head_b string, groups string, tail_a string, tail_b string, "
    schema += "links binary, n_a long, n_b long"

    def columns(found: list[Fragment | None]) -> list[pa.Array]:
        values = zip(*[astuple(f) if f else [None] * len(names) for f in found], strict=True)
        return [pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column("number").to_pylist(), batch.column("text"), strict=True):
                low, high, words = zip(*byte_ranges(text.as_py(), range_bytes), strict=True)
                at = range(len(words))
                yield pa.record_batch([pa.array(c) for c in ([number] * len(at), at, low, high, words)], names=["number", "at", "low", "high", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*models.value)
        for batch in batches:
            texts = zip(*(batch.column(c).to_pylist() for c in ("text", "low", "high")), strict=True)
            found = columns([aligner.fragment(*t) for t in texts])
            yield pa.record_batch([batch.column("number"), batch.column("at"), *found], names=["number", "at", *names])

    def join(part: pa.Table) -> pa.Table:
        part = part.sort_by("at")
        known = part["cut"].null_count == 0
        found = reduce(joined, (Fragment(**r) for r in part.select(names).to_pylist())) if known else None
        at = pa.array([part["at"][0].as_py() // FAN_IN], pa.int64())
        return pa.table([part["number"][:1], at, *columns([found])], names=["number", "at", *names])

    found = rows.select("number", "text").mapInArrow(split, parts.schema).repartition("number", "at").mapInArrow(encode, schema)
    ranges = 1 + longest // range_bytes
    while ranges > 1:
        found = found.groupBy("number", F.floor(F.col("at") / FAN_IN)).applyInArrow(join, schema)
        ranges = -(-ranges // FAN_IN)
    return rows.select(ROW, "number").join(found.drop("at"), "number")


def aligned(
    docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """``docs`` (text and others) with the alignment of both tokenizers' ids.

    The paths name a byte-level BPE tokenizer (a) and a SentencePiece model (b). Both
    encode each text with a blank before it and without special tokens. text is
    replaced by groups (``a1,a2|b1;a3|b2,b3``), links (for each group its last a id and
    last b id, the only two that end together, as 32-bit numbers a << 16 | b), n_a and
    n_b. Texts that are null or empty, and those whose bytes either tokenizer doesn't give
    back, have no tokens. Repeated rows stay; an empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
        with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(packed_row(docs.drop("text")), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    names = ["groups", "links", "n_a", "n_b"]
    schema = rows.selectExpr(ROW, "text groups", "cast(text as binary) links", "cast(null as long) n_a", "cast(null as long) n_b").schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*models.value)
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            texts = (t.as_py() for t in batch.column("text"))
            parts = [aligner.fragment(" " + t) if t else None for t in texts]
            found = zip(*[(p.whole(), p.links, p.n_a, p.n_b) if p else ("", b"", 0, 0) for p in parts], strict=True)
            kinds = (pa.string(), pa.binary(), pa.int64(), pa.int64())
            yield pa.record_batch([batch.column(ROW), *map(pa.array, found, kinds)], names=[ROW, *names])

    short = F.octet_length("text") < range_bytes
    long = _fragments(rows.where(~short), models, range_bytes)
    head = F.concat("head_a", F.lit("|"), "head_b")
    whole = long.select(
        ROW,
        F.when(F.col("cut"), F.concat_ws(";", head, F.nullif("groups", F.lit("")))).otherwise("").alias("groups"),
        F.coalesce("links", F.lit(b"")).alias("links"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_a", "n_b")],
    )
    return unpacked(rows.where(short).mapInArrow(encode, schema).union(whole), **{c: F.col(c) for c in names})


def link_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All different ``links`` of the corpus, sorted, and how often each occurs.

    Two tokens that end together have bytes of which one's are the end of the other's. So
    there can't be more different links than the tokens of both vocabularies have bytes,
    however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u4"), return_counts=True)
            yield pa.record_batch([pa.array(links.astype(np.int64)), pa.array(n)], names=["link", "n"])

    counts = texts.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    found = counts.toPandas().sort_values("link")
    return found["link"].to_numpy(np.uint32), found["n"].to_numpy(np.int64)


def with_link_scores(texts: DataFrame) -> DataFrame:
    """``texts`` (a stored table with links) with count_sum, the sum of the corpus-wide
    counts of a text's links, and n_best, how many of them are the most frequent one of
    their b id (ties included)."""
    links, n = link_counts(texts)
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, links & 0xFFFF, n)
    sent = texts.sparkSession.sparkContext.broadcast((links, n, n == most[links & 0xFFFF]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = sent.value
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            own = batch.column("links").to_pylist()
            place = np.searchsorted(links, np.frombuffer(b"".join(own), "<u4"))
            ends = np.cumsum([0] + [len(x) // 4 for x in own])
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[place], dtype=np.int64)])[ends]) for values in (n, best)]
            yield pa.record_batch([batch.column(ROW), *map(pa.array, sums)], names=[ROW, "count_sum", "n_best"])

    packed = texts.select(packed_row(texts), "links")
    schema = packed.selectExpr(ROW, "cast(null as long) count_sum", "cast(null as long) n_best").schema
    return unpacked(packed.mapInArrow(look_up, schema), count_sum=F.col("count_sum"), n_best=F.col("n_best"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ids of two tokenizers align in every document."""
    found = aligned(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_groups = (F.octet_length("links") / 4).cast("long")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    texts = stored(found.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), "links", digest.alias("groups_sha256")), "alignment")
    return with_link_scores(texts).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
