"""Sets of films liked together and user weights, against direct computations on made-up
ratings."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from marquee.operators import liked_together, reliability
from marquee.operators.liked_together import films_liked_together
from marquee.operators.reliability import reliable_raters
from tests.helpers import plan_for_large_tables, ratings_frame


def test_liked_sets_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(str(u), str(m), rng.choice(["3.5", "4", "4.5", "5", "5", "bad"]), "1") for u in range(40) for m in range(9) if rng.random() < 1 - m / 14]
    rows += rows[:20]
    fans = defaultdict(set)
    for u, m, score, _ in rows:
        if score in ("4", "4.5", "5"):
            fans[int(m)].add(u)
    want = {}
    for size in range(2, 10):
        for films in itertools.combinations(sorted(fans), size):
            users = len(set.intersection(*(fans[m] for m in films)))
            if users >= 4 and users >= 0.3 * max(len(fans[m]) for m in films):
                want[films] = users
    found = films_liked_together(ratings_frame(spark, rows), least_users=4, least_share=0.3).collect()
    assert {tuple(r["films"]): r["users"] for r in found} == want and len(found) == len(want)
    assert max(map(len, want)) >= 3
    assert films_liked_together(ratings_frame(spark, rows[:0])).count() == 0


def test_longer_sets_are_counted_without_a_shuffle(spark, monkeypatch):
    plans, stored = [], liked_together.stored

    def noted(df, job):
        plans.append(plan_for_large_tables(spark, lambda: df.select("*")))
        return stored(df, job)

    monkeypatch.setattr(liked_together, "stored", noted)
    rows = [(str(u), str(m), "5", "1") for u in range(4) for m in range(3)]
    assert films_liked_together(ratings_frame(spark, rows), least_users=4).count() == 4
    shuffles = [line for plan in plans for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "last#" in line]


def test_liked_sets_keep_ids_of_any_size(spark):
    ids = [-(2**31), -1, 0, 2**31 - 1]
    rows = [(str(u), str(m), "4", "1") for u in range(5) for i, m in enumerate(ids) if u >= i % 2]
    found = {tuple(r["films"]): r["users"] for r in films_liked_together(ratings_frame(spark, rows), least_users=4).collect()}
    sets = [s for n in (2, 3, 4) for s in itertools.combinations(ids, n)]
    assert found == {s: 5 if s == (ids[0], ids[2]) else 4 for s in sets}


@pytest.mark.parametrize("batch_pairs", [1, 7, 1000])
def test_lists_are_split_alike_in_pieces_of_any_size(monkeypatch, batch_pairs):
    monkeypatch.setattr(liked_together, "BATCH_PAIRS", batch_pairs)
    rng = random.Random(3)
    lists = [sorted((rng.randint(1, 30) << 32) + film for film in range(rng.randint(0, 9))) for _ in range(12)]
    batch = pa.RecordBatch.from_pydict({"films": pa.array([[i] for i in range(12)], pa.list_(pa.int64())), "next": pa.array(lists, pa.list_(pa.int64()))})
    want = [
        ([i], film, later)
        for i, films in enumerate(lists)
        for k, film in enumerate(films)
        if (later := [x for x in films[k + 1 :] if film >> 32 >= 0.2 * (x >> 32)])
    ]
    split = liked_together.followed(0.2)(iter([batch.slice(0, 5), batch.slice(5)]))
    assert [(r["films"], r["film"], r["next"]) for piece in split for r in piece.to_pylist()] == want


def test_random_raters_weigh_little(spark):
    rng = random.Random(8)
    quality = {m: rng.choice([1.0, 2.0, 3.0, 4.0, 5.0]) for m in range(25)}
    rows = [(u, m, q if u < 30 else rng.choice([1.0, 2.0, 3.0, 4.0, 5.0])) for u in range(36) for m, q in quality.items() if rng.random() < 0.7]
    rows += rows[:15]
    weight = dict.fromkeys(range(36), 1.0)
    while True:
        level = {}
        for m in quality:
            own = [(weight[u], s) for u, film, s in rows if film == m]
            level[m] = sum(w * s for w, s in own) / sum(w for w, _ in own)
        before, weight = weight, {}
        for u in before:
            errors = [(s - level[m]) ** 2 for user, m, s in rows if user == u]
            weight[u] = (5 + len(errors)) / (5 + sum(errors))
        if max(abs(weight[u] - before[u]) for u in before) <= 1e-6:
            break
    found = {r["user_id"]: r for r in reliable_raters(ratings_frame(spark, [(str(u), str(m), str(s), "1") for u, m, s in rows])).collect()}
    assert {u: r["weight"] for u, r in found.items()} == pytest.approx(weight, abs=1e-5)
    assert sum(r["ratings"] for r in found.values()) == len(rows)
    assert max(weight[u] for u in range(30, 36)) < 1 < min(weight[u] for u in range(30))


def test_rounds_shuffle_films_but_not_ratings(spark):
    parts = reliability.rating_parts(ratings_frame(spark, [("1", "7", "4", "1"), ("2", "7", "5", "1")]))
    levels = spark.createDataFrame([(7, [0], 4.0, 4.0, 0.0)], reliability.LEVELS)
    plan = plan_for_large_tables(spark, lambda: reliability.next_levels(parts, levels))
    parts.unpersist()
    lines = plan.splitlines()
    kept = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
    assert "Sort [part" in lines[kept - 1] and "Exchange" not in lines[kept - 1]
