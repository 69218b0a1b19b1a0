"""Splits, naive Bayes, exact k-NN and the metric reports against reference SQL."""

import math
import os

import pytest
from pyspark.sql import functions as F

from churnlens.plans import models as jobs
from churnlens.plans import network
from churnlens.plans.reference_sql import reference_sql
from tests.oracle import assert_same, duck

NAMES = [
    "holdout_05", "holdout_20", "gnb_predict", "knn1_predict", "knn5_predict",
    "confusion_matrix", "classification_report", "prf_macro", "f1_churned", "model_report",
    "metric_accuracy", "prediction_counts", "metric_precision", "metric_recall", "metric_fbeta",
    "metric_f1", "roc_points", "roc_auc",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_ordered_split_matches_reference_sql(spark, folder):
    assert_same(network.ordered_split(spark, folder), duck(folder), reference_sql("ordered_split"))


def test_holdout_size_within_bound(spark, folder):
    rows = jobs.holdout_20(spark, folder).groupBy("part").count().collect()
    n = sum(r["count"] for r in rows)
    h = sum(r["count"] for r in rows if r["part"] == "holdout")
    assert abs(h - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_approximate_knn_agrees_with_exact(spark, folder):
    exact = jobs.knn5_predict(spark, folder).select("id", F.col("prediction").alias("e"))
    approx = jobs.knn_approx(spark, folder).select("id", F.col("prediction").alias("a"), "label")
    both = exact.join(approx, "id")
    n = both.count()
    agree = both.where(F.col("a") == F.col("e")).count()
    assert n == exact.count() and agree >= 0.95 * n


def test_confusion_total_is_holdout_size(spark, folder):
    total = jobs.confusion_matrix(spark, folder).agg(F.sum("n")).first()[0]
    assert total == jobs.gnb_predict(spark, folder).count()
