"""The jobs that read tables, from end to end, against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from marquee.llm import alignment, exact_dedup, language_model, mixing, packing, pii, quality, simhash, substrings, toxicity

# Made-up words and insults.
RNG = np.random.default_rng(11)
CLEAN = [" ".join(f"w{int(x)}" for x in RNG.integers(0, 5000, 30)) for _ in range(120)]
TOXIC = [f"you stupid idiots ruin {text}" for text in CLEAN[:40]]
TEXTS = [*CLEAN, *TOXIC, CLEAN[0], CLEAN[0], CLEAN[1].upper(), "", None, "İ one word", "long — text " * 4000]
SOURCES = ["web", "books", None, "", "news"]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def written(spark, sources: list[str | None], rows: int = len(TEXTS)) -> str:
    """A folder with ``documents`` and ``labels``; the column names clash with the operators' own."""
    tables = tempfile.mkdtemp(prefix="run-")
    docs = [(i, t, "en", sources[i % len(sources)], 0, "r") for i, t in enumerate(TEXTS[:rows])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, row string").repartition(
        3
    ).write.parquet(f"{tables}/documents.parquet")
    labels = [(i, i % 5, int(t in TOXIC)) for i, t in enumerate(TEXTS[:rows])]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    return tables


@pytest.fixture(scope="module")
def tables(spark):
    return written(spark, SOURCES)


def test_exact_duplicates(spark, tables):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in exact_dedup.exact_duplicates(spark, tables).select(columns).collect()} == expected


def test_near_duplicates(spark, tables):
    prints = []
    for text in TEXTS:
        words = WORDS.findall(lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(prints)))
    for _ in prints:
        nearest = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if nearest == component:
            break
        component = nearest
    rows = simhash.near_duplicates(spark, tables).select("doc_id", "fingerprint", "component_id").collect()
    assert {tuple(r) for r in rows} == {(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component, strict=True))}


def test_source_mixture(spark, tables):
    rows = mixing.source_mixture(spark, tables).collect()
    size = [len(WORDS.findall(t or "")) for t in TEXTS]
    held, taken, target = Counter(), Counter(), {}
    for i, n in enumerate(size):
        held[SOURCES[i % 5]] += n
    for r in rows:
        source = SOURCES[r["doc_id"] % 5]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], held[source])
        assert r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    assert sum(target.values()) == pytest.approx(sum(size))
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    # Code-point order, null last: "", books, news, web, null.
    level = max(target[s] / w for s, w in zip(["", "books", "news", "web", None], [1, 2, 3, 1, 2], strict=True))
    for source, weight in zip(["", "books", "news", "web", None], [1, 2, 3, 1, 2], strict=True):
        assert target[source] == pytest.approx(min(3 * held[source], level * weight))


def test_language_model_scores(spark, tables):
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))]
    tokens = [[*WORDS.findall(lowered(t)), None] for t in TEXTS]
    counts = Counter(w for own, out in zip(tokens, held_out, strict=True) if not out for w in own)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in language_model.language_model_scores(spark, tables).collect()}
    assert len(rows) == len(TEXTS) and any(held_out)
    for i, own in enumerate(tokens):
        r = rows[i]
        known = sum(counts[w] > 0 for w in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(own), known, total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert r["base_score"] == pytest.approx(base) and math.isfinite(r["score"]) and r["score"] < 0


def test_pipeline_keeps_each_clean_text_once(spark):
    # With a single source, the mix takes every document that reaches it once.
    rows = corpus_pipeline.run(spark, written(spark, ["web"])).collect()
    packed = {i for r in rows for i in r["doc_ids"]}
    once = {i for i, t in enumerate(TEXTS) if t and t not in TOXIC and TEXTS.index(t) == i} - {TEXTS.index(CLEAN[1].upper())}
    assert packed == once
    assert all(len(r["ids"]) == 2 * r["length"] <= 2 * 2048 for r in rows)


@pytest.mark.parametrize(
    "job",
    [
        exact_dedup.exact_duplicates, simhash.near_duplicates, mixing.source_mixture, packing.packed_documents,
        language_model.language_model_scores, toxicity.toxicity_scores, quality.quality_sample,
        pii.pseudonymised_documents, substrings.without_repeated_passages, alignment.aligned_documents, corpus_pipeline.run,
    ],
)
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark, written(spark, SOURCES, rows=0)).count() == 0
