"""Whitened embeddings against NumPy's eigenvectors and exact whole-number sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loanlens.llm import whitening

SCHEMA = "id long, v array<double>, component string"


def plain(rows: list, scale: int) -> dict:
    """{id: x vector} of the usable rows, cut down to whole numbers one entry at a time."""
    kept = {}
    for key, v, _ in rows:
        if v is not None and all(c is not None and math.isfinite(c) for c in v):
            kept[key] = [math.floor(scale * c) for c in v]
    return kept


def test_coordinates_equal_plain_eigenvectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(0, 1, (300, 7)) * [9, 5, 3, 2, 1, 0.5, 0.1] + 1000).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    # A third of all rows share one vector, which counts once in the fit.
    rows += [(1000 + i, vectors[0], None) for i in range(150)]
    rows += [(2000, None, "x"), (2001, [1.0, None, *[0.0] * 5], "x"), (2002, [math.nan] * 7, "x"), (2003, [math.inf] * 7, "x")]
    got = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5), "id", "v", most=4).collect()

    kept = plain(rows, 256)
    distinct = sorted(set(map(tuple, kept.values())))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array(distinct) - np.array(sums) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    assert len(got) == 4 * len(kept)
    sign = {}
    for r in got:
        x, e = kept[r.id], values[r.component - 1]
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        assert r.explained == pytest.approx(e / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        want = float((np.array(x) - np.array(sums) / n) @ components[:, r.component - 1] / math.sqrt(e))
        if abs(want) > 1e-3:
            assert sign.setdefault(r.component, want * r.whitened > 0) == (want * r.whitened > 0)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)


def test_small_eigenvalues_stay_accurate():
    random = np.random.default_rng(1)
    rotation, _ = np.linalg.qr(random.normal(size=(40, 40)))
    wanted = np.concatenate([10.0 ** -np.arange(10), np.zeros(30)])
    values, components = whitening.jacobi(whitening.pivoted_cholesky((rotation * wanted) @ rotation.T))
    assert values[:10] == pytest.approx(wanted[:10], rel=1e-6)
    assert np.allclose(components.T @ components, np.eye(components.shape[1]), atol=1e-9)


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0), ([None], 0), ([[]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]], 1),
        ([[1.0], [1.0, 5.0], []], 2), ([[0.0, 1.0], [5.0, 1e300]], 1),
    ],
)
def test_odd_tables(spark, vectors, components):
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], SCHEMA)
    got = whitening.whiten_embeddings(df, "id", "v").collect()
    assert len(got) == components * len(vectors)
    assert all(math.isfinite(r.whitened) for r in got)


def test_sums_and_deviations_beyond_a_long_stay_exact(spark):
    big = (1 << 62) - 5
    x = spark.createDataFrame([([big, 1],), ([big, 2],), ([big - 1, 3],)], "x array<long>")
    assert whitening.column_sums(x) == [3 * big - 1, 6]
    fitted = whitening.Whitening(3, [3 * big - 1, 6], np.zeros(0), np.zeros((0, 0)), 0.0)
    assert fitted.deviations(np.array([[big, 1], [0, 0]])) == [1 + 9, None]
