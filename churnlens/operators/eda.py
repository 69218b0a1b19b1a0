"""Exploratory counts: calendar histograms, churn rates per attribute, retention and hours of use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import DAY_US, floor_div, micros_between
from churnlens.operators.features import with_subscription

WEEK_US = 7 * DAY_US


def calendar_histogram(usage: DataFrame, part: Column, name: str) -> DataFrame:
    """Rows and non-null counts of each column per value of a time part."""
    return usage.groupBy(part.alias(name)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("feature_name").alias("n_feature_name"),
        F.count("usage_duration").alias("n_usage_duration"),
        F.count("accepted").alias("n_accepted"))


def churn_rate_by(users: DataFrame, key: Column, name: str) -> DataFrame:
    """Users, churned users and churn rate per value of ``key`` (null is a group)."""
    return (users.groupBy(key.alias(name))
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.count(F.when(F.col("churned") == 1, 1)).alias("n_churned"))
            .withColumn("churn_rate", F.col("n_churned") / F.col("n_users")))


def feature_churn_lift(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Churn among each feature's labelled users compared with churn over all labelled users.

    ``usage`` must be distinct (id, feature_name) pairs or rows; ``users``
    one row per id with ``churned``.  The base rate is a scalar subquery, so
    no cross join is planned.
    """
    labels = users.select("id", F.col("churned"))
    pairs = (usage.where(F.col("feature_name").isNotNull())
             .select("id", "feature_name").distinct()
             .join(labels, "id"))
    labelled = usage.select("id").distinct().join(labels, "id")
    base = labelled.select(F.avg((F.col("churned") == 1).cast("double"))).scalar()
    per = (pairs.groupBy("feature_name")
           .agg(F.count(F.lit(1)).alias("n_users"),
                F.count(F.when(F.col("churned") == 1, 1)).alias("n_churned"))
           .withColumn("churn_rate", F.col("n_churned") / F.col("n_users")))
    return per.withColumn("lift", F.try_divide(F.col("churn_rate"), base))


def weekly_retention(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Per weekly subscription cohort and week since subscription: subscribers observed, and those active.

    A subscriber's week is observed if it ends no later than the last use in the log.
    """
    cohort = F.date_trunc("week", "subscription_date").cast("date").alias("cohort_week")
    subscribers = users.where("subscription_date is not null").select("id", "subscription_date").distinct()
    last = usage.agg(F.max("end_use_date").alias("last")).first()["last"]
    weeks = floor_div(micros_between("subscription_date", F.lit(last and str(last)).cast("timestamp_ntz")), WEEK_US)
    observed = (subscribers.groupBy(cohort, weeks.alias("weeks")).count().where("weeks > 0")
                .select("cohort_week", "count", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("weeks") - 1)).alias("week_no"))
                .groupBy("cohort_week", "week_no").agg(F.sum("count").alias("n_observed")))
    week = floor_div(micros_between("subscription_date", "end_use_date"), WEEK_US)
    active = (with_subscription(usage.select("id", "feature_name", "end_use_date"), subscribers)
              .where((week >= 0) & (week < weeks)).select("id", cohort, week.alias("week_no")).distinct()
              .groupBy("cohort_week", "week_no").agg(F.count("*").alias("n_active")))
    n_active = F.coalesce("n_active", F.lit(0).cast("bigint"))
    return (observed.join(active, ["cohort_week", "week_no"], "left")
            .select("cohort_week", "week_no", "n_observed", n_active.alias("n_active"),
                    (n_active / F.col("n_observed")).alias("retention")))


def hour_profile(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Mean share of a user's activity in each hour of the day, for churned and for kept users."""
    hours = [F.count(F.when(F.hour("end_use_date") == h, 1)) / F.count("*") for h in range(24)]
    shares = usage.groupBy("id").agg(F.array(*hours).alias("shares"))
    means = F.array(*[F.avg(F.col("shares")[h]) for h in range(24)])
    return (users.select("id", "churned").distinct().join(shares, "id")
            .groupBy("churned").agg(F.count("*").alias("n_users"), means.alias("means"))
            .select("churned", "n_users", F.posexplode("means").alias("hour", "mean_share"))
            .select("churned", "hour", "n_users", "mean_share"))


def feature_drift(train_usage: DataFrame, test_usage: DataFrame) -> DataFrame:
    """Per feature name, how many users of each table use it, and their share of its active users."""
    def users(usage: DataFrame, table: str) -> DataFrame:
        named = usage.where("feature_name is not null").select("id", "feature_name").distinct()
        active = named.select(F.count_distinct("id")).scalar()
        n = F.count(F.lit(1)).alias(f"n_{table}_users")
        return named.groupBy("feature_name").agg(n).withColumn(f"{table}_share", F.col(f"n_{table}_users") / active)

    both = users(train_usage, "train").join(users(test_usage, "test"), "feature_name", "full").na.fill(0)
    return both.select("feature_name", "n_train_users", "n_test_users", "train_share", "test_share",
                       (F.col("test_share") - F.col("train_share")).alias("share_change"),
                       (F.col("n_train_users") > 0).alias("in_vocabulary"))
