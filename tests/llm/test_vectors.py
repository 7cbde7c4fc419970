"""Whitening and clustering of made-up vectors, against plain versions on the driver."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tessera.llm import vector_clusters, whitening

SCHEMA = "vec_id long, embedding array<double>, x string, component string, to_pivots string"


def frame(spark, rows):
    """Vectors with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], SCHEMA)


def vectors(n: int, dims: int, seed: int = 1) -> list[tuple[int, list[float]]]:
    """Vectors with some structure, one of them repeated often."""
    rng = np.random.default_rng(seed)
    found = (rng.normal(size=(n, 3)) * [3, 2, 1]) @ rng.normal(size=(3, dims)) * 0.2 + rng.normal(size=(n, dims)) * 0.2 + 0.7
    found[: n // 3] = found[0]
    return [(i, v.tolist()) for i, v in enumerate(found, 1000)]


def odd(dims: int) -> list[tuple[int | None, list | None]]:
    """Rows that are left out, then a repeated row, one without an id and one with a negative zero."""
    good = [0.5] * dims
    return [(900, None), (901, []), (902, [None, *good[1:]]), (903, [float("nan"), *good[1:]]),
            (904, [float("-inf"), *good[1:]]), (905, [*good, 1.0]), (7, good), (7, good), (None, [0.25, *good[1:]]),
            (906, [-0.0, *good[1:]])]


def whole(v: list[float]) -> list[int]:
    return [math.floor(c * 256) for c in v]


def kept(rows, dims):
    return [(i, whole(v)) for i, v in rows if v is not None and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)]


def test_whitening_equals_a_plain_decomposition(spark):
    rows = vectors(300, 12) + odd(12)
    used = kept(rows, 12)
    distinct = np.array(sorted({tuple(x) for _, x in used}))
    n, sums = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = whitening.whiten(frame(spark, rows)).collect()
    assert len(found) == 4 * len(used) and {r.n for r in found} == {n}
    assert all(r.identity_error < 1e-9 for r in found)
    by_row = {(r.vec_id, r.component): r for r in found}
    for component in range(1, 5):
        value, direction = values[-component], directions[:, -component]
        plain = {i: (np.array(x) - sums / n) @ direction / math.sqrt(value) for i, x in used}
        sign = np.sign(plain[1000] * by_row[1000, component].whitened)
        for i, x in used:
            row = by_row[i, component]
            assert row.whitened == pytest.approx(sign * plain[i], abs=1e-9)
            assert row.explained == pytest.approx(value / values.sum(), rel=1e-9)
            assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))


def test_whitening_of_few_and_huge_vectors(spark):
    one = whitening.whiten(frame(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])])).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one) == [
        (i, c, 1, 0, None, 0.0, None) for i in (1, 2) for c in (1, 2)]
    line = whitening.whiten(frame(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)])).collect()
    assert all((r.whitened is None) == (r.component > 1) for r in line)
    assert [r.explained for r in line if r.component == 1] == pytest.approx([1.0] * 5)
    huge = whitening.whiten(frame(spark, [(1, [1e300, 0.0]), (2, [-1e300, 1.0])])).collect()
    assert len(huge) == 4 and {r.deviation for r in huge} == {None}
    assert whitening.whiten(frame(spark, [])).collect() == []
    assert whitening.whiten(frame(spark, odd(3)[:5] + [(1, [])])).collect() == []


def plain_clusters(rows, k, rounds):
    """Lloyd's algorithm with every distance computed."""
    digest = {i: hashlib.sha256(f"2:{i}".encode()).hexdigest() for i, _ in rows}
    first = sorted(rows, key=lambda r: (r[0] is None, digest[r[0]], r[1]))[:k]
    centroids = [x for _, x in first]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, x in rows:
            groups.setdefault(nearest(x)[1], []).append(x)
        for c, members in groups.items():
            centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(x)[::-1]) for i, x in rows]
    inertia = {c: sum(d for _, g, d in found if g == c) for c in range(len(centroids))}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in found]


@pytest.mark.parametrize("k", [1, 7, 500])
def test_clusters_equal_plain_rounds(spark, k):
    rows = vectors(200, 8) + odd(8)
    found = vector_clusters.clusters(frame(spark, rows), k=k, rounds=3, dims=8)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_clusters(kept(rows, 8), k, 3), key=repr)


def test_clusters_of_huge_and_missing_vectors(spark):
    rows = [(1, [1e15, 0.0]), (2, [1e15, 4.0]), (3, [-1e15, 0.0])]
    found = {r.vec_id: r for r in vector_clusters.clusters(frame(spark, rows), k=2, rounds=2, dims=2).collect()}
    want = {r[0]: r for r in plain_clusters(kept(rows, 2), 2, 2)}
    assert {i: r.cluster for i, r in found.items()} == {i: r[1] for i, r in want.items()}
    assert {i: r.distance for i, r in found.items()} == {i: r[2] if r[2] < 2 ** 63 else None for i, r in want.items()}
    assert vector_clusters.clusters(frame(spark, [])).collect() == []
    assert vector_clusters.clusters(frame(spark, odd(8)), dims=64).collect() == []


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(2)
    points, x = rng.integers(-300, 300, (30, 5)), rng.integers(-300, 300, (400, 5))
    pivots = vector_clusters.choose_pivots(points)
    bounds = vector_clusters.Nearest(points, pivots).bounds(vector_clusters.distances(x, pivots))
    exact = ((x[:, None] - points[None]) ** 2).sum(-1)
    assert (bounds <= exact).all() and (bounds > exact / 2).any()
