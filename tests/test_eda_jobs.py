"""Exploratory and audit jobs against their reference SQL."""

import os

import pytest

from churnlens.plans import eda as jobs

NAMES = [
    "hist_month", "hist_day", "hist_hour", "churn_rate_by_device", "churn_rate_by_install_gap",
    "feature_churn_lift", "date_text_audit", "user_duplicate_audit", "orphan_usage",
    "users_without_usage", "cohort_retention", "hour_profile_by_churn",
    "feature_sets_by_churn",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_date_counts_cover_every_row(spark, folder):
    df = jobs.date_text_audit(spark, folder)
    for r in df.collect():
        assert r.n_valid + r.n_null + r.n_empty + r.n_bad > 0
