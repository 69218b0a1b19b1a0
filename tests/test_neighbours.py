"""Exact neighbour search against a brute-force answer on small built inputs.

The inputs include repeated points (ties broken by the smaller id), a far
outlier on the reference side, a query far outside the reference range,
a dense cluster that fills one cell with many tiles, rows in many cells, and k larger
than the reference set.
"""

import numpy as np
import pytest

from churnlens.operators import cell_index
from churnlens.operators import neighbours as nn


def _brute(q, r, k):
    out = {}
    for qid, qx in q:
        d = sorted((sum((a - b) * (a - b) for a, b in zip(qx, rx)), rid) for rid, _, rx in r)
        out[qid] = [rid for _, rid in d[:k]]
    return out


def _run(spark, q, r, k):
    qdf = spark.createDataFrame([(i, x) for i, x in q], "id bigint, x array<double>")
    rdf = spark.createDataFrame(r, "id bigint, label int, x array<double>")
    rows = nn.exact_knn(qdf, rdf, k).collect()
    got = {}
    for row in sorted(rows, key=lambda t: (t["qid"], t["rank"])):
        got.setdefault(row["qid"], []).append(row["nid"])
    return got


def _points(seed, n, dim, scale=1.0, offset=0.0):
    rng = np.random.default_rng(seed)
    return [[float(v) for v in row] for row in rng.normal(offset, scale, (n, dim))]


@pytest.mark.parametrize("k", [1, 5])
def test_exact_matches_brute_force_with_odd_rows(spark, k):
    ref_x = _points(1, 300, 6) + [[1e5] * 6] + [[0.5] * 6] * 3
    r = [(i, i % 2, x) for i, x in enumerate(ref_x)]
    q_x = _points(2, 40, 6) + [[0.5] * 6, [-3e4] * 6, [7.0, -7.0, 0.0, 0.0, 0.0, 0.0]]
    q = [(1000 + i, x) for i, x in enumerate(q_x)]
    assert _run(spark, q, r, k) == _brute(q, r, k)


def test_dense_cell_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(nn, "TILE", 16)
    ref_x = _points(3, 200, 3, scale=0.01) + _points(4, 20, 3, scale=50.0)
    r = [(i, 0, x) for i, x in enumerate(ref_x)]
    q = [(5000 + i, x) for i, x in enumerate(_points(5, 60, 3, scale=0.01))]
    assert _run(spark, q, r, 5) == _brute(q, r, 5)


def test_k_above_reference_size_returns_all(spark):
    r = [(i, 1, [float(i), 0.0]) for i in range(3)]
    q = [(10, [0.2, 0.0]), (11, [100.0, 5.0])]
    assert _run(spark, q, r, 5) == _brute(q, r, 5)


@pytest.mark.parametrize("scale", [0.1, 3.0])
def test_neighbours_in_other_cells_are_found(spark, monkeypatch, scale):
    monkeypatch.setattr(cell_index, "LARGE_CELL", 40)
    monkeypatch.setattr(nn, "TILE", 32)
    middles = _points(6, 8, 4, scale=3.0)
    near = lambda seed, n: [[a + b for a, b in zip(middles[i % 8], x)] for i, x in enumerate(_points(seed, n, 4, scale))]
    ref_x = near(7, 400) + [[1.0, 2.0, 3.0, 4.0]] * 100 + [[1e6, 0.0, 0.0, 0.0]]
    r = [(i, i % 2, x) for i, x in enumerate(ref_x)]
    q = [(5000 + i, x) for i, x in enumerate(near(8, 60) + [[1.0, 2.0, 3.0, 4.0]] * 20 + [[9e5, 1.0, 0.0, 0.0]])]
    assert _run(spark, q, r, 5) == _brute(q, r, 5)


def test_no_rows(spark):
    r, q = [(1, 0, [1.0])], [(2, [1.0])]
    df = spark.createDataFrame(r, "id bigint, label int, x array<double>")
    asked = spark.createDataFrame(q, "id bigint, x array<double>")
    assert nn.exact_knn(asked, df.limit(0), 1).collect() == []
    assert nn.exact_knn(asked.limit(0), df, 1).collect() == []


def test_far_rows_do_not_open_every_cell(spark, monkeypatch):
    monkeypatch.setattr(cell_index, "LARGE_CELL", 40)
    monkeypatch.setattr(nn, "TILE", 40)
    searched, search = [], nn._search

    def counted(queries, *rest):
        searched.append(queries.count())
        return search(queries, *rest)

    monkeypatch.setattr(nn, "_search", counted)
    far = [[300.0, 0.0], [-300.0, 0.0], [0.0, 300.0], [0.0, -300.0]]
    line = lambda seed, n: [[i * 1000.0 / n, *x] for i, x in enumerate(_points(seed, n, 2, 0.1))]
    r = [(i, 0, x) for i, x in enumerate(line(9, 640) + [[i * 25.0, *far[i % 4]] for i in range(40)])]
    q = [(5000 + i, x) for i, x in enumerate(line(10, 100))]
    assert _run(spark, q, r, 5) == _brute(q, r, 5)
    assert searched[0] == len(q) and searched[1] <= 2 * len(q)
