import numpy as np
import pytest

from churnlens.operators import cell_index


def _tables(spark, n, dim=8, seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 5, (20, dim))
    points = lambda m: (centres[rng.integers(0, 20, m)] + rng.normal(0, 1, (m, dim))).tolist()
    reference = [(i, i % 2, x) for i, x in enumerate(points(n))]
    reference += [(n + i, 1, [9.0] * dim) for i in range(n // 3)]  # a third of the rows are copies
    queries = [(i, x) for i, x in enumerate(points(100))] + [(500 + i, [9.0] * dim) for i in range(50)]
    return (queries, reference, spark.createDataFrame(queries, "id long, x array<double>"),
            spark.createDataFrame(reference, "id long, label int, x array<double>").repartition(4))


def _exact(queries, reference, k):
    ids, x = np.array([r[0] for r in reference]), np.array([r[2] for r in reference])
    return {q: ids[np.lexsort((ids, ((x - v) ** 2).sum(axis=1)))[:k]].tolist() for q, v in queries}


def _found(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.qid, r["rank"])):
        found.setdefault(r.qid, []).append(r.nid)
    return found


def test_few_reference_rows_are_searched_exactly(spark):
    queries, reference, asked, rows = _tables(spark, 300)
    assert _found(cell_index.approx_knn(asked, rows, 5).collect()) == _exact(queries, reference, 5)


@pytest.mark.parametrize("n", [3000, 12000])
def test_bounded_comparisons_find_most_neighbours(spark, monkeypatch, n):
    monkeypatch.setattr(cell_index, "LARGE_CELL", 1000)
    queries, reference, asked, rows = _tables(spark, n)
    found = cell_index.approx_knn(asked, rows, 5).collect()
    assert max(r.n_compared for r in found) <= cell_index.CANDIDATES
    got, want = _found(found), _exact(queries, reference, 5)
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) > 0.9
    assert all(got[500 + i] == want[500 + i] for i in range(50))
