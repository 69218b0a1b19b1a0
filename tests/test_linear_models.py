"""Logistic regression against Newton's method, and the kernel SVM on rings that no line separates."""

import math

import numpy as np
import pytest

from churnlens.operators import models as ml
from churnlens.plans import models as jobs


def _newton(x, y):
    """Weights and intercept with the smallest ``|w|^2 / 4 + log-loss``.

    With two classes the softmax model has weights w/2 and -w/2, whose penalty is |w|^2 / 4.
    """
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [0.5] * (x.shape[1] - 1))
    loss = lambda w: w @ ridge @ w / 2 + np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum()
    w = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (p - y) + ridge @ w
        step = np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x + ridge, slope, rcond=None)[0]
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-9:
            size /= 2
        w = w - size * step
        if np.abs(step).max() < 1e-12:
            break
    return w, loss


def test_logistic_regression_finds_the_minimum(spark, small):
    split = jobs.materialised(jobs.eda_split(spark, small))
    rows = {part: split.where(split.part == part).select("id", "label", "x").toPandas() for part in ("train", "holdout")}
    w, loss = _newton(np.stack(rows["train"]["x"]), rows["train"]["label"].to_numpy(float))
    model = ml.fit_logistic(split.where(split.part == "train"))
    own = np.append(model.interceptVector[1] - model.interceptVector[0],
                    model.coefficientMatrix.toArray()[1] - model.coefficientMatrix.toArray()[0])
    assert loss(own) <= loss(w) * (1 + 1e-5)

    hold = rows["holdout"].set_index("id")
    found = jobs.lr_predict(spark, small).toPandas().set_index("id")
    assert sorted(found.index) == sorted(hold.index)
    want = 1 / (1 + np.exp(-(w[0] + np.stack(hold["x"]) @ w[1:])))
    assert np.abs(found["p_churn"].loc[hold.index] - want).max() < 0.01
    assert (found["prediction"] == (found["p_churn"] > 0.5)).all()


def test_logistic_regression_needs_few_passes_over_counts_that_rise_together(spark):
    rnd = np.random.default_rng(4)
    uses = np.append(rnd.lognormal(3, 1.3, 1999), 200_000)  # one account is far busier than all others
    x = rnd.poisson(uses[:, None] / np.arange(1, 41) ** 1.2).astype(float)
    y = (rnd.random(2000) < 1 / (1 + np.exp(0.3 * (x[:, 5] - x[:, 6])))).astype(int)
    rows = spark.createDataFrame([(int(label), v.tolist()) for label, v in zip(y, x)], "label int, x array<double>")
    w, loss = _newton(x, y.astype(float))
    model = ml.fit_logistic(rows, max_iter=60)
    own = np.append(model.interceptVector[1] - model.interceptVector[0],
                    model.coefficientMatrix.toArray()[1] - model.coefficientMatrix.toArray()[0])
    assert loss(own) <= loss(w) * (1 + 1e-6)


def test_fourier_features_multiply_to_the_kernel(spark):
    x = np.random.default_rng(1).normal(0, 1, (30, 4))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, x array<double>")
    z = np.stack(ml.FourierFeatures(4, 0.25, 4000).transform(df).orderBy("id").toPandas()["z"])
    kernel = np.exp(-0.25 * ((x[:, None] - x[None]) ** 2).sum(axis=2))
    assert np.abs(z @ z.T - kernel).max() < 5 / math.sqrt(4000)


@pytest.mark.parametrize("inner", [0, 1])
def test_kernel_svm_separates_rings(spark, inner):
    rnd = np.random.default_rng(2)
    angle, far = rnd.uniform(0, 2 * math.pi, 400), np.arange(400) % 2
    x = np.column_stack([np.cos(angle), np.sin(angle)]) * (1 + 2 * far + rnd.normal(0, 0.1, 400))[:, None]
    rows = spark.createDataFrame([(i, int(f != inner), v.tolist()) for i, (f, v) in enumerate(zip(far, x))],
                                 "id int, label int, x array<double>")
    found = ml.fit_kernel_svm(rows.where("id < 300")).transform(rows.where("id >= 300"), ["id", "label"]).toPandas()
    assert len(found) == 100 and (found["prediction"] == found["label"]).mean() > 0.95
    assert found["p_churn"][found["label"] == 1].min() > found["p_churn"][found["label"] == 0].max()


def test_svm_predictions_cover_the_holdout(spark, tiny):
    found = jobs.svm_predict(spark, tiny).toPandas()
    hold = jobs.holdout_20(spark, tiny).where("part = 'holdout'").toPandas()
    assert sorted(found["id"]) == sorted(hold["id"])
    assert set(found["prediction"]) <= {0.0, 1.0} and found["p_churn"].between(0, 1).all()
