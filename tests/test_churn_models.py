"""Models against their laws: two fits of one model, folds, and sequences against reference SQL."""

import datetime as dt
import math
import os

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from churnlens.operators import sequences
from churnlens.plans import eda, models
from churnlens.plans.reference_sql import reference_sql
from churnlens.schemas import USAGE
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_both_naive_bayes_fits_agree(spark, folder):
    rows = models.gnb_ml(spark, folder).collect()
    assert len(rows) == models.gnb_predict(spark, folder).count() > 0
    for r in rows:
        assert abs(r.p_churn - r.p_churn_ref) <= 1e-6
        assert r.same or abs(r.p_churn_ref - 0.5) <= 1e-6


def test_sequence_model_matches_reference_sql(spark, folder):
    assert_same(models.sequence_churn_predict(spark, folder), duck(folder), reference_sql("sequence_churn_predict"))


def test_drift_matches_reference_sql(spark, folder):
    assert_same(eda.train_test_drift(spark, folder), duck(folder), reference_sql("train_test_drift"))


def test_depth_is_chosen_on_unseen_users(spark, tiny, tmp_path):
    seen = []

    def fit(train):
        seen.append({r.id for r in train.select("id").collect()})
        return models.ml.fit_forest(train, num_trees=2)

    split = models.rf_split(spark, tiny).select("id", "label", "x")
    found = models.cross_validated(split, fit, 3, 0).collect()
    assert sorted(r.id for r in found) == sorted(r.id for r in split.collect())
    assert all(sum(r.id in s for s in seen) == 2 for r in found)

    rows = models.rf_tuning(spark, tiny, max_depths=(1, 4), target=str(tmp_path)).orderBy("max_depth").collect()
    assert [r.max_depth for r in rows] == [1, 4] and {r.n_users for r in rows} == {len(found)}
    for r in rows:
        assert math.isclose(r.f1, 2 * r.tp / (r.tp + r.fp + r.n_churned))
    chosen = max(rows, key=lambda r: (r.f1, -r.max_depth))
    assert [r.max_depth for r in rows if r.chosen] == [chosen.max_depth]
    forest = RandomForestClassificationModel.load(f"{tmp_path}/forest")
    assert max(tree.depth for tree in forest.trees) <= chosen.max_depth


def test_neighbours_across_partitions(spark):
    """One busy account fills several ranges; no pair is lost or made up where they meet."""
    names = ["Crop", "Blur", "Filters"]
    rows = [(1, names[i * i % 7 % 3], dt.datetime(2025, 3, 1) + dt.timedelta(seconds=i // 2)) for i in range(4000)]
    rows += [(i, names[i % 3], dt.datetime(2025, 3, 1)) for i in range(-50, 60) if i != 1]
    usage = spark.createDataFrame([(i, n, float(k), t, 1, t) for k, (i, n, t) in enumerate(rows)], USAGE).repartition(6)
    ordered = sorted((i, t, n) for i, n, t in rows)
    want = {}
    for (i, _, a), (j, _, b) in zip(ordered, ordered[1:]):
        if i == j:
            want[i, a, b] = want.get((i, a, b), 0) + 1
    found = sequences.neighbour_pairs(usage)
    assert {(r.id, r.a, r.b): r.n for r in found.collect()} == want


def test_sequences_without_training_rows(spark, tiny):
    usage = spark.createDataFrame([(1, "Crop", 1.0, dt.datetime(2025, 3, 1), 1, dt.datetime(2025, 3, 1))], USAGE)
    labels = spark.createDataFrame([(1, 1)], "id long, churned int")
    rows = sequences.churn_by_sequence(usage.where(F.lit(False)), labels, usage).collect()
    assert [(r.id, r.n_pairs, r.p_churn, r.churned) for r in rows] == [(1, 0, 0.5, 0)]
    assert [r.churned for r in sequences.churn_by_sequence(usage, labels, usage).collect()] == [1]
