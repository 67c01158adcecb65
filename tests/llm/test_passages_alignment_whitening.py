"""Repeated passages, tokenizer alignment and whitening on small tables made up for the
tests, each compared with a direct computation."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import alignment, substrings, whitening

PASSAGE = " ".join(f"p{i}" for i in range(45))
#: Repeats across documents and inside one, a passage cut short, odd white space, marks
#: that tokenizers treat in their own way, a long text, nulls and empty texts.
TEXTS = [
    (3, f"first words here {PASSAGE} and an end"), (9, f"other\twords {PASSAGE}\n{PASSAGE} more"), (4, None), (5, ""),
    (6, " \n\t "), (7, PASSAGE[: PASSAGE.index(" p19")]), (8, PASSAGE), (10, "la " * 60), (11, "Naïve  <|endoftext|>\r\n Ünï 中文 😀 x"),
    (12, "a▁b"), (13, " ".join(random.Random(1).choices(["the", "quick", "Éé", "1999", "...\n", "don't"], k=9000))),
]


@pytest.fixture()
def documents(spark, scratch):
    spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def words_without_repeats(texts: list[str | None], window: int) -> list[tuple[int, list[str]]]:
    seen, found = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            if passage in seen:
                gone |= set(range(i, i + window))
            seen.add(passage)
        found.append((len(words), [w for i, w in enumerate(words) if i not in gone]))
    return found


def test_repeated_passages_match_brute_force(spark, documents):
    got = {r["doc_id"]: tuple(r)[1:] for r in substrings.without_repeated_passages(spark, documents).collect()}
    rows = sorted(TEXTS)
    want = {
        i: (n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
        for (i, _), (n, kept) in zip(rows, words_without_repeats([t for _, t in rows], 20), strict=True)
    }
    assert got == want
    assert sum(n for _, n, _ in got.values()) > 150


def test_passages_do_not_depend_on_slices(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit("kept")).repartition(5)
    want = words_without_repeats([t for _, t in rows], 5)
    for size in (200, 8_000_000):
        found = substrings.repeated_passages(docs, 5, size).orderBy("doc_id").collect()
        assert [(r["n_words"], r["text"].split()) for r in found] == want
        for r, (_, text) in zip(found, rows, strict=True):
            gone = {i for part in r["removed"] for i in range(part["first"], part["last"] + 1)}
            assert [w for i, w in enumerate(text.split()) if i not in gone] == r["text"].split()


def test_passages_of_rows_without_their_own_id(spark):
    rows = [(None, PASSAGE), (1, PASSAGE), (2, PASSAGE), (2, PASSAGE), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = substrings.repeated_passages(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in found) == [("1", 0), ("2", 45), ("2", 45), ("None", 0), ("None", 45)]
    assert substrings.repeated_passages(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    byte_bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    return aligner, byte_bpe, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def aligned_directly(tokenizers, text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, token by token."""
    aligner, byte_bpe, pieces = tokenizers
    if not text:
        return []
    whole = (" " + text).encode()
    a, b = byte_bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    if b"".join(aligner.b_bytes[i] for i in b) != whole:
        return []
    ends = lambda ids, sizes: np.cumsum([sizes[i] for i in ids]).tolist()
    a_ends, b_ends = ends(a, aligner.a_sizes), ends(b, aligner.b_sizes)
    assert a_ends[-1] == b_ends[-1] == len(whole)
    cuts = sorted(set(a_ends) & set(b_ends))
    return [
        ([i for i, e in zip(a, a_ends, strict=True) if low < e <= high], [i for i, e in zip(b, b_ends, strict=True) if low < e <= high])
        for low, high in zip([0, *cuts], cuts, strict=False)
    ]


def test_alignment_matches_brute_force(spark, documents, tokenizers):
    groups = {i: aligned_directly(tokenizers, t if i != 13 else t[:40_000]) for i, t in TEXTS}
    spark.createDataFrame([(i, t if i != 13 else t[:40_000]) for i, t in TEXTS], "doc_id long, text string").write.mode(
        "overwrite").parquet(f"{documents}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.aligned_documents(spark, documents).collect()}
    count = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    text = lambda ids: ",".join(map(str, ids))
    for i, g in groups.items():
        links = [(a[-1], b[-1]) for a, b in g]
        digest = hashlib.sha256(";".join(f"{text(a)}|{text(b)}" for a, b in g).encode()).hexdigest() if g else ""
        assert got[i] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
            sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), digest,
        )
    assert groups[12] == [] and len(groups[13]) > 5000


def test_fragments_join_in_any_order(tokenizers):
    aligner, rng = tokenizers[0], random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["a", "bc ", " ", "\n", "中文", "é", "tion", "0", "'s", "\t"], k=rng.randint(1, 40)))
        whole = aligner.fragment(" " + text)
        parts = [aligner.fragment(t, low, high) for low, high, t in alignment.byte_ranges(text, rng.randint(1, 9))]
        assert reduce(alignment.joined, parts) == whole
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [alignment.joined(parts[i], parts[i + 1])]
        assert parts == [whole]


def test_long_texts_align_as_short_ones(spark):
    docs = spark.createDataFrame([*TEXTS[:-1], (None, "x y"), (3, "x y")], "doc_id long, text string").withColumn("links", F.lit(1))
    whole, cut = (sorted(map(str, alignment.aligned(docs, range_bytes=n).collect())) for n in (1 << 20, 16))
    assert whole == cut and len(whole) == 12
    assert alignment.aligned(docs.limit(0)).count() == 0


def vector_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)))]
    rows += [(1000 + i, rows[7][1]) for i in range(100)]  # copies
    return rows + [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2003, [1.0, 2.0]), (2004, []), (None, rows[3][1])]


def test_whitening_matches_numpy(spark, scratch):
    rows = vector_rows()
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, scratch).toPandas()
    usable = [(i, v) for i, v in rows if v and len(v) == 6 and None not in v and v[0] == v[0]]
    x = {i: np.floor(np.float32(v).astype(float) * 64).astype(np.int64) + 1_000_000 for i, v in usable}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 6 * len(usable) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    got = got[got["vec_id"].notna()]
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    ids = [i for i in x if i is not None]
    want = np.stack([(x[i] - sums / n) @ vectors / np.sqrt(values) for i in ids])
    assert np.abs(np.abs(table.loc[ids].to_numpy()) - np.abs(want)).max() < 1e-8
    assert got.groupby("component")["explained"].first().to_numpy() == pytest.approx(values / values.sum())
    assert got.groupby("vec_id")["deviation"].first().to_dict() == {i: int(((n * x[i] - sums) ** 2).sum()) for i in ids}


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, most in ((1, 5), (130, 1 << 40), (64, 1)):
        block = rng.integers(-most, most, (rows, 5))
        exact = block.astype(object)
        assert (whitening.cross_products(block) == exact.T @ exact).all()


def test_vectors_that_do_not_vary(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>").withColumn("n", F.lit("x"))
    assert [(r["n"], r["deviation"], r["whitened"]) for r in whitening.whitened(same).collect()] == [(1, 0, [])] * 2
    assert whitening.whitened(same.limit(0)).count() == 0
