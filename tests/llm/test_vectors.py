"""Vector operators against brute force on small invented vectors, odd rows included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import collision_search, vector_dedup

ODD = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [])]


def vectors(seed: int) -> dict[int, np.ndarray]:
    random = np.random.default_rng(seed)
    centres = random.standard_normal((20, 16))
    rows = np.vstack([random.standard_normal((200, 16)), np.repeat(centres, 10, axis=0) + 0.12 * random.standard_normal((200, 16))])
    rows[:5] = rows[0]
    return dict(enumerate(rows))


def table(spark, rows: dict, odd: list):
    return spark.createDataFrame([*((i, v.tolist()) for i, v in rows.items()), *odd], "vec_id long, embedding array<double>")


def cosines(rows: dict) -> np.ndarray:
    unit = np.array(list(rows.values()))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return unit @ unit.T


def test_nearest_neighbours(spark):
    rows = vectors(1)
    found = collision_search.nearest_neighbours(table(spark, rows, ODD), F.col("vec_id") % 20 == 0, k=5, block_rows=150, batch_queries=8)
    got: dict = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    similar, hits = cosines(rows), 0
    assert set(got) == set(range(0, 400, 20))
    for q, ids in got.items():
        others = sorted((i for i in rows if i != q), key=lambda i: (-round(similar[q, i], 12), i))[:5]
        hits += len(set(others) & set(ids))
        assert len(ids) == 5 and q not in ids
    assert hits >= 0.95 * 5 * len(got)


def test_equal_vectors_rank_by_id_in_every_block(spark):
    centres = np.random.default_rng(5).standard_normal((40, 16))
    rows = {i: centres[i % 40] for i in range(400)}
    found = collision_search.nearest_neighbours(table(spark, rows, ODD), F.col("vec_id") % 9 == 0, k=5, block_rows=70, batch_queries=16)
    got: dict = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i in range(q % 40, 400, 40) if i != q][:5] for q in range(0, 400, 9)}


def test_fewer_candidates_than_asked_for(spark):
    rows = {0: np.ones(16), 1: np.arange(16.0), 2: -np.ones(16)}
    found = collision_search.nearest_neighbours(table(spark, rows, ODD), F.col("vec_id") == 0)
    assert [(r["rank"], r.vec_id) for r in sorted(found.collect(), key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert collision_search.nearest_neighbours(table(spark, {}, []), F.col("vec_id") == 0).count() == 0


def test_linked_vectors(spark):
    rows = vectors(2)
    linked = cosines(rows) >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    while (lower := np.where(linked | np.eye(len(rows), dtype=bool), root, len(rows)).min(axis=1)).tolist() != root.tolist():
        root = lower
    want = {(i, int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in rows} | {(i, 0, i, True) for i, _ in ODD}
    assert {tuple(r) for r in vector_dedup.near_duplicate_vectors(table(spark, rows, ODD)).collect()} == want
    assert vector_dedup.near_duplicate_vectors(table(spark, {}, [])).count() == 0


def test_missed_pairs_are_found_beside_a_large_group(spark, monkeypatch):
    """A search that finds only the large group is noticed, and all vectors are compared."""
    random = np.random.default_rng(3)
    group = random.standard_normal(16) + 0.01 * random.standard_normal((150, 16))
    pairs = np.repeat(random.standard_normal((60, 16)), 2, axis=0) + 0.01 * random.standard_normal((120, 16))
    rows = dict(enumerate(np.vstack([group, pairs])))
    only_group = spark.createDataFrame([(i, 0, 1.0, True) for i in range(1, 150)], "u long, v long, sim double, linked boolean")
    monkeypatch.setattr(vector_dedup, "MAX_PASSES", 1)
    monkeypatch.setattr(vector_dedup, "_cells", lambda *_: only_group)
    monkeypatch.setattr(vector_dedup, "_descend", lambda *_: only_group)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(table(spark, rows, [])).collect()}
    linked = cosines(rows) >= 0.95
    assert {i: n for i, (n, _) in found.items()} == {i: int(linked[i].sum()) - 1 for i in rows}
    assert all(found[i][1] == i - i % 2 for i in range(150, 270))


def test_neighbours_in_a_dense_region_are_refined_until_they_settle(spark):
    """From random neighbours, most pairs of close vectors find each other."""
    random = np.random.default_rng(4)
    centre = 3 * random.standard_normal(16)
    rows = dict(enumerate(np.repeat(centre + random.standard_normal((400, 16)), 2, axis=0) + 0.02 * random.standard_normal((800, 16))))
    start = [(u, int(v), float(cosines({0: rows[u], 1: rows[int(v)]})[0, 1]), False) for u in rows for v in random.choice(800, 8, replace=False) if u != v]
    edges = spark.createDataFrame(start, "u long, v long, sim double, linked boolean")
    members = spark.createDataFrame([(i, v.tolist(), 1) for i, v in rows.items()], "id long, x array<double>, weight long")
    refined = vector_dedup._refine(members, edges, 800, 0.999, 0).where("NOT linked")
    assert refined.where("u % 2 = 0 AND v = u + 1").count() >= 0.97 * 400
