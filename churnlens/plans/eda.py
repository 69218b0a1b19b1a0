"""Exploratory and audit jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import audits, eda, feature_sets
from churnlens.operators.users import typed_users
from churnlens.sources.tables import distinct_usage, distinct_users, load_folder


def hist_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training usage rows and non-null counts per month number."""
    usage = distinct_usage(load_folder(spark, folder).train_usage)
    return eda.calendar_histogram(usage, F.month("end_use_date"), "month")


def hist_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training usage rows and non-null counts per day of month."""
    usage = distinct_usage(load_folder(spark, folder).train_usage)
    return eda.calendar_histogram(usage, F.dayofmonth("end_use_date"), "day")


def hist_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training usage rows and non-null counts per hour of day."""
    usage = distinct_usage(load_folder(spark, folder).train_usage)
    return eda.calendar_histogram(usage, F.hour("end_use_date"), "hour")


def churn_rate_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per cleaned initial device."""
    users = typed_users(load_folder(spark, folder).train_users)
    return eda.churn_rate_by(users, F.col("initial_device"), "device")


def churn_rate_by_install_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per install-to-subscription gap in 30-day months."""
    users = typed_users(load_folder(spark, folder).train_users)
    return eda.churn_rate_by(users, F.col("install_months"), "months")


def feature_churn_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: churn among its labelled users and its lift over the base rate."""
    t = load_folder(spark, folder)
    return eda.feature_churn_lift(t.train_usage, typed_users(t.train_users))


def date_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid / null / empty / unparseable date texts per export and column."""
    t = load_folder(spark, folder)
    return (audits.date_text_counts(distinct_users(t.train_users), "train")
            .unionByName(audits.date_text_counts(distinct_users(t.test_users), "test")))


def user_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ids occurring more than once in an export."""
    t = load_folder(spark, folder)
    return (audits.duplicate_ids(t.train_users, "train")
            .unionByName(audits.duplicate_ids(t.test_users, "test")))


def orphan_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage ids with no row in the matching user export."""
    t = load_folder(spark, folder)
    return (audits.orphan_usage(distinct_usage(t.train_usage), t.train_users, "train")
            .unionByName(audits.orphan_usage(distinct_usage(t.test_usage), t.test_users, "test")))


def users_without_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with no usage rows at all."""
    t = load_folder(spark, folder)
    return (audits.users_without_usage(t.train_users, t.train_usage, "train")
            .unionByName(audits.users_without_usage(t.test_users, t.test_usage, "test")))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each weekly subscription cohort that still uses the app in later weeks."""
    t = load_folder(spark, folder)
    return eda.weekly_retention(t.train_usage, typed_users(t.train_users))


def hour_profile_by_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of use of churned and kept subscribers, every user weighing the same."""
    t = load_folder(spark, folder)
    return eda.hour_profile(distinct_usage(t.train_usage), t.train_users)


def train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Feature use of training and test users, so that unseen or shifted features show before scoring."""
    t = load_folder(spark, folder)
    return eda.feature_drift(t.train_usage, t.test_usage)


def feature_sets_by_churn(spark: SparkSession, folder: str, min_percent: int = 30) -> DataFrame:
    """Combinations of features that many training subscribers share, and whether they go with churn."""
    t = load_folder(spark, folder)
    return feature_sets.feature_sets_by_churn(t.train_usage, typed_users(t.train_users), min_percent)
