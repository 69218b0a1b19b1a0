"""The weekly replay and the combined submission against plain recounts of their rows."""

import datetime as dt
import math
import os

import pytest

from churnlens.operators import features as fx
from churnlens.plans import features, forecasts
from churnlens.schemas import TEST_USERS, TRAIN_USERS, USAGE
from churnlens.sources import sinks


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_weeks_of_the_replay(spark, data_root, name):
    folder = os.path.join(data_root, name)
    users = [(r.cutoff, r.churned) for r in features.snapshot_features(spark, folder).where("snapshot_day = 7").collect()]
    want = {}
    for monday in {c.date() - dt.timedelta(days=c.weekday()) for c, _ in users}:
        t = dt.datetime.combine(monday, dt.time())
        train = [y for c, y in users if c + dt.timedelta(days=22) <= t]
        test = [y for c, y in users if t <= c < t + dt.timedelta(days=7)]
        if set(train) == {0, 1}:
            want[monday] = (len(train), len(test), sum(test))
    rows = forecasts.churn_backtest(spark, folder).collect()
    assert {r.week_start: (r.n_train, r.n_test, r.n_churned) for r in rows} == want and want
    for r in rows:
        assert 0 <= r.tp <= r.n_churned and 0 <= r.fp <= r.n_test - r.n_churned
        assert math.isclose(r.f1, 2 * r.tp / max(r.tp + r.fp + r.n_churned, 1))


def test_combined_submission(spark, small, tmp_path):
    rows = forecasts.ensemble_submission(spark, small, target=str(tmp_path)).collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in features.features_rf_test(spark, small).select("id").collect())
    assert len({r.cutoff for r in rows}) == 1
    for r in rows:
        assert all(0 <= p <= 1 for p in (r.p_forest, r.p_logistic, r.p_bayes, r.p_churn))
        assert r.churned == (r.p_churn >= r.cutoff)
    written = {(int(r.id), float(r.churned)) for r in sinks.read_submission_csv(spark, f"{tmp_path}/submission").collect()}
    assert written == {(r.id, r.churned) for r in rows}


@pytest.mark.parametrize("labelled", [True, False])
def test_inputs_of_both_kinds_come_from_one_pass(spark, labelled):
    start = dt.datetime(2025, 3, 1)
    uses = [(1, "Crop", 4.0, 0, 1), (1, "Blur", None, 3, 0), (1, None, 2.0, 3, None), (2, "Crop", 1.0, 5, None),
            (3, None, 1.0, 5, 1), (4, "Blur", 6.0, 1, 1), (1, "Crop", 4.0, 0, 1)]
    usage = spark.createDataFrame([(i, name, took, start + dt.timedelta(days=day), ok, start) for i, name, took, day, ok in uses], USAGE)
    people = [(1, "2024-12-20 00:00:00", "2025-03-01 00:00:00", None, 1, 0), (2, None, "2025-02-01 00:00:00", None, 0, 1)]
    users = spark.createDataFrame(people if labelled else [(*p[:4], p[5]) for p in people], TRAIN_USERS if labelled else TEST_USERS)
    vocab = fx.vocabulary(usage)
    forest, others = ({r.id: r.x for r in rows.collect()} for rows in forecasts._model_inputs(usage, users, vocab, labelled))
    unlabelled = {} if labelled else {4: [1, 0, 1, 0]}
    assert others == {1: [1, 1, 0.5, 71], 2: [0, 1, 0, 0]} | unlabelled
    assert forest == {1: [1, 1, 0.5, 2, 3, 2], 2: [0, 1, 0, 0, 1, 1]} | ({} if labelled else {4: [1, 0, 1, 0, 6, 0]})
