"""Whitening against plain numpy, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "kept out") for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    found = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # A hot vector, a repeated ID, and vectors that take no part.
    found += [(400 + i, vectors[0].tolist()) for i in range(150)] + [(5, vectors[7].tolist())]
    return found + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] + [0.0] * 5)]


def _expected(rows):
    usable = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    x = np.array([np.floor(256 * np.array(v, np.float32).astype(float)) for _, v in usable])
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    order = np.argsort(-values)[:4]
    white = (x - fit.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order])
    deviations = [sum(int(len(fit) * a - s) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    return usable, len(fit), white, deviations, values[order] / values.sum()


def test_equals_numpy(spark, rows, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 32)
    monkeypatch.setattr(whitening, "BLOCKS_AT_ONCE", 2)
    usable, n, white, deviations, explained = _expected(rows)
    found = whitening.whiten_vectors(_table(spark, rows).repartition(5)).collect()
    assert len(found) == len(usable)
    key = lambda r: (r[0], r[1])
    want = sorted(zip([i for i, _ in usable], deviations, white.tolist()), key=key)
    got = sorted(((r.vec_id, int(r.deviation), r.whitened) for r in found), key=key)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    got_white, want_white = np.array([g[2] for g in got]), np.array([w[2] for w in want])
    sides = np.sign((got_white * want_white).sum(axis=0))
    assert np.allclose(got_white, want_white * sides, atol=1e-9)
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    assert np.allclose(found[0].explained, explained, rtol=1e-9)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        assert whitening.whiten_vectors(_table(spark, rows)).collect() == []


def test_fewer_directions_than_components(spark):
    found = whitening.whiten_vectors(_table(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])])).collect()
    assert sorted((r.vec_id, round(abs(r.whitened[0]), 9), len(r.whitened)) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_different_lengths_fail(spark):
    with pytest.raises(ValueError, match="components"):
        whitening.whiten_vectors(_table(spark, [(1, [0.0]), (2, [1.0, 1.0])]))


def test_one_row_per_component(spark, rows, tmp_path):
    _table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert sorted({r.component for r in found.collect()}) == [1, 2, 3, 4]
    assert found.count() == 4 * (300 + 150 + 1)
