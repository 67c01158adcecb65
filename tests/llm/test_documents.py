"""Document operators on small tables made up for the tests: nulls, empty and long
texts, ties, repeated rows, extra columns with clashing names and empty tables."""

from __future__ import annotations

import os
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import exact_dedup, language_model, mixing, packing, pii, quality, simhash, toxicity
from marquee.llm.tables import stored, word_count
from marquee.llm.tokens import WordEncoder, default_tokenizer_path

LONG = "Long text, with — naïve words; " * 3000
ROWS = [
    (1, "a b c d", "x", 0.5), (2, "a b c d", "y", 1.0), (2, "a b c d", "y", 1.0), (3, "A b c d", None, 2.0),
    (4, "", "x", None), (5, None, "x", 0.1), (None, "only text", "y", 0.2), (7, LONG, "x", 0.3), (8, LONG, "z", 0.3),
]
# Names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, score double"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns(
        {"row": F.lit("r"), "fingerprint": F.lit(1), "keep_id": F.lit(2), "part": F.lit(3), "size": F.lit(4)}
    ).repartition(3)


def test_exact_groups(spark, docs):
    rows = exact_dedup.duplicate_groups(docs, keep="largest").collect()
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[text or ""].append(i)
    assert len(rows) == len(ROWS)
    ids = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in rows}
    assert ids == {
        (i, max((m for m in members if m is not None), default=None), len(members))
        for members in groups.values() for i in members
    }
    assert sum(r["kept"] for r in rows) == len(groups)
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_exact_survivors_keep_their_columns(docs):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "4", "7", "None"]


def test_one_large_run_over_many_partitions(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "other").otherwise("same").alias("text"))
    rows = exact_dedup.duplicate_groups(docs.repartition(8), keep="smallest").groupBy("keep_id", "group_size").agg(
        F.count("*").alias("n"), F.sum(F.col("kept").cast("int")).alias("kept")
    )
    assert {tuple(r) for r in rows.collect()} == {(0, 1000, 1000, 1), (1, 2000, 2000, 1)}


def test_near_duplicates(docs):
    rows = simhash.near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id").collect()
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == len(ROWS)
    assert (found[1], found[2], found[3], found[4], found[5], found[8]) == (1, 1, 1, 4, 4, 7)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "7", "None"]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63, 20)
    values = sorted({int(b) ^ sum(1 << int(k) for k in rng.integers(0, 62, n)) for b in base for n in (0, 1, 1, 2, 3, 4)})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    far = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    for distance, segments in ((2, 2), (3, 4), (4, 3)):
        got = {frozenset(r) for r in simhash.linked_fingerprints(table, distance, segments).collect()}
        assert got == {frozenset((a, b)) for a in values for b in values if a < b and far(a, b) <= distance}


def test_packing_places_every_token_once(docs, spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = stored(packing.token_pieces(docs).withColumn("number", F.monotonically_increasing_id()), "test")
    ids = defaultdict(dict)
    for r in pieces.select("row.doc_id", "piece", "ids").collect():
        ids[r["doc_id"]][r["piece"]] = bytes(r["ids"])
    for i, text, *_ in ROWS:
        whole = np.frombuffer(b"".join(ids[i][k] for k in sorted(ids[i])), "<u4").tolist()
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = defaultdict(list)
    for r in pieces.join(packing.pack(pieces), "number").collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.packed_sequences(docs).agg(F.sum("length")).first()[0] == sum(map(sum, [[b for _, b in s] for s in sequences.values()]))
    assert packing.packed_sequences(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [3_000, 40_000])
def test_packing_ends_with_many_short_pieces(spark, count):
    pieces = stored(spark.range(count).select(F.col("id").alias("number"), F.lit(1).cast("long").alias("length")), "test")
    fill = packing.pack(pieces).groupBy("sequence_id").agg(F.count("*").alias("n"), F.max("offset").alias("last")).collect()
    assert sum(r["n"] for r in fill) == count
    assert all(r["last"] == r["n"] - 1 < 2048 for r in fill)
    assert len(fill) == -(-count // 2048)


def test_crossover_keeps_all_pieces():
    import random

    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(200)]
    one = packing.best_fit(lengths, range(200), [], 100)
    other = packing.best_fit(lengths, reversed(range(200)), [], 100)
    child = packing.crossover(lengths, one, other, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(200))
    assert all(sum(lengths[i] for i in b) <= 100 for b in child)
    assert len(packing.evolve(lengths, [], 100, seed=1)) <= len(packing.best_fit(lengths, sorted(range(200), key=lambda i: -lengths[i]), [], 100))


def test_crossover_beats_plain_best_fit():
    # Six pieces that fill two sequences, five times over; plain best fit needs one more.
    lengths = [5, 4, 4, 3, 2, 2] * 5
    plain = packing.best_fit(lengths, sorted(range(30), key=lambda i: -lengths[i]), [], 10)
    best = packing.evolve(lengths, [], 10, seed=1)
    assert (len(plain), len(best)) == (11, 10)
    assert sorted(i for b in best for i in b) == list(range(30))
    assert all(sum(lengths[i] for i in b) <= 10 for b in best)


def test_words_are_encoded_as_in_whole_texts():
    with open(default_tokenizer_path(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    for text in ("İstanbul", "İSTANBUL'da İ, x", "Straße; İzmir.", "e\u0301te\u0301", "ΑΣ, ﬁn", " a\t b\n\nc "):
        assert encoder.text(text) == encoder.whole(text)


def test_packed_documents_on_unusual_rows(spark):
    """The query over a table made up here, ids checked against the tokenizer itself."""
    tables = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tables}/documents.parquet")
    rows = packing.packed_documents(spark, tables).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter()
    for i, text, *_ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 2048):
            piece = ids[k : k + 2048]
            expected[i, k // 2048, k, len(piece), zlib.crc32(piece.tobytes())] += 1
    assert expected == Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows)
    tokens = sum(r["length"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) == -(-tokens // 2048)


def test_pseudonyms_need_a_key_to_agree(spark):
    # The address is made up for this test.
    tables = tempfile.mkdtemp(prefix="run-")
    docs = spark.createDataFrame([(1, "write to ab@c.org"), (2, "ab@c.org"), (3, None)], "doc_id long, text string")
    docs.write.parquet(f"{tables}/documents.parquet")
    found = lambda: {r["doc_id"]: r["text"] for r in pii.pseudonymised_documents(spark, tables).collect()}
    first, second = found(), found()
    assert first[1] == "write to " + first[2] and first[3] is None
    assert first[2] != second[2]
    spark.conf.set(pii.KEY_SETTING, "a key for this test")
    try:
        assert found() == found()
    finally:
        spark.conf.unset(pii.KEY_SETTING)


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), ("c", 100), (None, 9)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 120 words, weights 1, 2, 3, 1: b stops at 3; then c, a and null share 117 by 3, 1, 1.
    assert got == pytest.approx({"a": 23.4, "b": 3.0, "c": 70.2, None: 23.4})


def test_targets_of_many_sources(spark):
    rng = np.random.default_rng(5)
    size = (10 ** (6 * rng.random(3000))).astype(int)
    rows = [(f"site{i:05d}", int(n)) for i, n in enumerate(size)]
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long")).orderBy("source").toPandas()
    weight = np.arange(3000) % 3 + 1
    # Brute force: bisect the level at which the targets add up to all words.
    low, high = 0.0, float(size.sum())
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if np.minimum(3 * size, level * weight).sum() < size.sum() else (low, level)
    assert got["weight"].tolist() == weight.tolist()
    assert got["target"].to_numpy() == pytest.approx(np.minimum(3 * size, high * weight))


def test_sources_that_share_a_stratum_are_mixed_exactly(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRATA", 3)
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(mixing, "RUN_BLOCKS", 2)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 100)
    docs = spark.range(1200).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.floor(F.sqrt("id")).cast("string")).alias("source"),
        (F.col("id") % 7 + 1).alias("words"),
    )
    found = mixing.mixture(docs, F.col("words")).select("row.source", "size", "target", "draws").collect()
    assert len(found) == 1200
    taken, target, shards = Counter(), {}, Counter()
    for r in found:
        assert len({d["copy"] for d in r["draws"]}) == len(r["draws"]) <= 3
        taken[r["source"]] += sum(d["words"] for d in r["draws"])
        target[r["source"]] = r["target"]
        shards.update({d["shard"]: d["words"] for d in r["draws"]})
    assert len(target) == 35 and all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert set(shards) == set(range(48)) and max(shards.values()) < 400


def test_mix_takes_each_source_to_its_target(docs):
    found = mixing.mixture(docs, word_count(F.col("text"))).select("row.source", "size", "target", "draws").collect()
    assert len(found) == len(ROWS)
    taken, target = Counter(), {}
    for r in found:
        words = sum(d["words"] for d in r["draws"])
        assert words <= 3 * r["size"]
        taken[r["source"]] += words
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    whole, largest = Counter(), Counter()
    texts = {t for _, t, *_ in ROWS}
    for r in mixed.collect():
        assert r["text"] in texts
        whole[r["source"]] += len(r["text"].split())
    for _, t, s, _ in ROWS:
        largest[s] = max(largest[s], len((t or "").split()))
    assert all(abs(whole[s] - t) <= largest[s] / 2 + 1 for s, t in target.items())
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_shards_split_the_blocks_exactly():
    parts = mixing.shard_counts([5, 0, 12], 7, 0, 7, seed=1)
    assert sum(held for _, held, _ in parts).tolist() == [5, 0, 12]
    alone = [mixing.shard_counts([5, 0, 12], 7, s, s + 1, seed=1)[0] for s in range(7)]
    assert [(s, h.tolist(), b.tolist()) for s, h, b in sorted(parts, key=lambda p: p[0])] == [(s, h.tolist(), b.tolist()) for s, h, b in alone]


def test_pseudonyms_keep_format_and_links(spark):
    # The personal data is made up for this test.
    text = "4111 1111 1111 1111 and 4111111111111112 on 1984-02-29 or 2023-02-30, +1 (301) 555-0346, 10.0.0.1, 300.1.1.1, ab@c.org"
    rows = spark.createDataFrame([(text,), (text,), ("",), (None,)], "text string").select(
        pii.pseudonymised(F.col("text"), "secret").alias("p")
    ).select("p.*").collect()
    new = rows[0]["text"]
    assert rows[0] == rows[1] and rows[0]["replaced"] == 5
    assert (rows[2]["text"], rows[3]["text"]) == ("", None)
    shape = lambda s: "".join("9" if c.isdigit() else c for c in s)
    assert shape(new)[:70] == shape(text)[:70]
    assert "4111111111111112" in new and "2023-02-30" in new and "300.1.1.1" in new
    assert "4111 1111" not in new and "555-0346" not in new and "ab@" not in new


def test_digits_are_permuted(spark):
    new = spark.range(1000).select(pii.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("n"))
    assert sorted(r["n"] for r in new.collect()) == [f"{i:03d}" for i in range(1000)]


def test_language_model_counts_exactly(docs):
    rows = language_model.scored(docs.select("doc_id", "text"), F.lit(True)).collect()
    tokens = {i: [*(t or "").encode().lower().split(), b"end"] for i, t, *_ in ROWS}
    counts = Counter(w for _, t, *_ in ROWS for w in [*(t or "").encode().lower().split(), b"end"])
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(ROWS)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), len(own), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r["score"] < 0


def test_language_model_is_the_same_however_it_is_split(spark):
    # Texts of made-up words, some of them much more common than others.
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"w{int(x)}" for x in 500 * rng.random(40) ** 3)) for i in range(200)]
    texts = stored(spark.createDataFrame([*rows, (None, None)], "doc_id long, text string"), "test")
    found = []
    for buckets, most in ((1, 10_000), (1, 0), (7, 20)):
        counts = stored(language_model.ngram_counts(texts, buckets, language_model.common_ngrams(texts, most)), "test")
        scores = language_model.score(texts, counts, language_model.fit(counts, buckets)).toPandas()
        found.append(scores.sort_values("doc_id").drop(columns="doc_id").to_numpy())
    exact, *others = found
    assert exact.shape == (201, 4)
    for other in others:
        assert other[:, :3] == pytest.approx(exact[:, :3])
        assert other[:, 3].mean() == pytest.approx(exact[:, 3].mean(), rel=0.01)


def test_pairs_seen_once_raise_the_score(spark):
    # The same made-up words in the order of a training text and in another one.
    rows = [(1, "a b c d e f", True), (2, "f d b e c a", False), (3, "a b c d e f", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    scores = {r["doc_id"]: r["score"] for r in language_model.scored(docs, F.col("training")).collect()}
    assert scores[3] == scores[1] > scores[2] + 0.1


def test_filter_errs_as_seldom_with_many_entries():
    rng = np.random.default_rng(1)
    for n in (1_000, 1_000_000):
        keys = rng.integers(0, 1 << 63, 2 * n, np.uint64)
        bloom = language_model.filled(keys[:n], np.full(n, 2))
        assert language_model.probed_levels(bloom, keys[:n]).min() == 2
        assert (language_model.probed_levels(bloom, keys[n:]) > 0).mean() < 0.01


def test_toxic_documents_are_found_and_groups_are_not_blamed(spark):
    # Made-up labelled texts: insults are toxic; "muslims" is named mostly in them.
    texts = [(i, f"the muslims are idiots {i}" if i % 4 == 0 else f"these clowns and idiots again {i}", 1) for i in range(60)]
    texts += [(100 + i, f"a quiet day by the river {i}" if i % 10 else f"muslims meet by the river {i}", 0) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts], "doc_id long, toxic int")
    asked = spark.createDataFrame([(1, "IDIOTS!!"), (2, "muslims and christians meet"), (3, ""), (4, None)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_score(asked, toxicity.train(docs, labels)).select("row.doc_id", "score").collect()}
    assert scores[1] > 0.5 and max(scores[2], scores[3], scores[4]) < 0.3
    none = toxicity.drop_toxic(asked, labels.limit(0))
    assert none.columns == ["doc_id", "text"] and none.count() == 4


def test_resampling_prefers_good_texts(spark):
    rows = [(i, "plain words in a row " * 5 if i % 2 else "$$ ## $$ ## " * 5) for i in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = quality.resampled(docs, docs.where("doc_id % 2 = 1 and doc_id < 100"), share=0.5).where("kept")
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == 101 and sum(i % 2 for i in ids) >= 99


def test_held_out_toxicity(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    scores = toxicity.toxicity_scores(spark, tables).where("held_out")
    labelled = scores.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("toxic is not null")
    right = {(r["toxic"], r["predicted"]): r["count"] for r in labelled.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] > 0.85 * (right[1, 1] + right.get((1, 0), 0))
    assert right.get((0, 1), 0) < 0.02 * right[0, 0]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in scores.limit(50).collect())
