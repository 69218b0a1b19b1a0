"""Per-user feature jobs over the training (and test) usage log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import floor_div, time_of_day
from churnlens.operators import features as fx
from churnlens.operators import sessions, snapshots
from churnlens.operators.users import typed_users
from churnlens.session import new_work_dir
from churnlens.sources.tables import distinct_usage, load_folder


def _train(spark: SparkSession, folder: str):
    return load_folder(spark, folder)


def pivot_feature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (id, feature_name, n) for every user with a named row and every vocabulary name."""
    t = _train(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    usage = distinct_usage(t.train_usage)
    grain = usage.groupBy("id", "feature_name").agg(F.count(F.lit(1)).alias("n"))
    dense = fx.with_names(fx.sparse_feature_counts(grain), vocab).select("id", fx.dense_counts("counts").alias("m"))
    return dense.select("id", F.explode("m").alias("feature_name", "n"))


def accepted_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null ``accepted`` values per user, and how many there are."""
    usage = distinct_usage(_train(spark, folder).train_usage)
    return usage.groupBy("id").agg(F.avg("accepted").alias("accepted"),
                                   F.count("accepted").alias("n_rated"))


def mean_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null usage durations per user."""
    usage = distinct_usage(_train(spark, folder).train_usage)
    return usage.groupBy("id").agg(F.avg("usage_duration").alias("usage_duration"))


def churn_label(spark: SparkSession, folder: str) -> DataFrame:
    """The churn label (double, null when unknown) of every id with training usage."""
    t = _train(spark, folder)
    ids = t.train_usage.select("id").distinct()
    users = typed_users(t.train_users).select("id", F.col("churned").cast("double").alias("churned"))
    return ids.join(users, "id", "left")


def clean_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each training user's initial device without the device-kind marker."""
    users = typed_users(_train(spark, folder).train_users)
    return users.select("id", F.col("initial_device").alias("device"))


def install_to_subscribe_days(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest whole days from installation to subscription per training user."""
    users = typed_users(_train(spark, folder).train_users)
    return users.select("id", F.col("install_days").alias("days"))


def install_to_subscribe_months(spark: SparkSession, folder: str) -> DataFrame:
    """Install-to-subscription gap in whole 30-day months, rounded down."""
    users = typed_users(_train(spark, folder).train_users)
    return users.select("id", F.col("install_months").alias("months"))


def delta_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the install-to-subscription gaps of each training user, in 30-day months; 0 without dates."""
    gaps = install_to_subscribe_months(spark, folder)
    return gaps.groupBy("id").agg(F.coalesce(F.sum("months"), F.lit(0).cast("bigint")).alias("delta_date"))


def days_since_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct usage row tagged with nearest whole days since subscription."""
    t = _train(spark, folder)
    usage = distinct_usage(t.train_usage).drop("logged_at")
    return fx.with_day_idx(usage, typed_users(t.train_users)).select(
        "id", "feature_name", "usage_duration", "end_use_date", "accepted", "day_idx")


def events_per_relative_day(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows per (user, day since subscription)."""
    t = _train(spark, folder)
    grain = fx.usage_grain(distinct_usage(t.train_usage), typed_users(t.train_users))
    return (grain.where(F.col("day_idx").isNotNull())
            .groupBy("id", "day_idx").agg(F.sum("n").alias("n")))


def busiest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the largest number of usage rows on one day since subscription."""
    t = _train(spark, folder)
    grain = fx.usage_grain(distinct_usage(t.train_usage), typed_users(t.train_users))
    return fx.busiest_days(grain)


def usage_with_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct usage row with its user's typed attributes (null when unknown)."""
    t = _train(spark, folder)
    users = typed_users(t.train_users).select(
        "id", "installation_date", "subscription_date", "initial_device", "churned")
    usage = distinct_usage(t.train_usage).drop("logged_at")
    return usage.join(users, "id", "left")


def busiest_user(spark: SparkSession, folder: str) -> int:
    """The id with the most usage rows (the natural stress case for per-user lookups)."""
    row = (_train(spark, folder).train_usage.groupBy("id").count()
           .orderBy(F.desc("count"), "id").first())
    return row["id"]


def user_usage(spark: SparkSession, folder: str, uid: int | None = None) -> DataFrame:
    """All distinct usage rows of one user; the filter reaches the parquet scan."""
    if uid is None:
        uid = busiest_user(spark, folder)
    usage = _train(spark, folder).train_usage.where(F.col("id") == F.lit(uid).cast("bigint"))
    return distinct_usage(usage)


def active_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time of day of every distinct usage row."""
    usage = distinct_usage(_train(spark, folder).train_usage)
    return usage.select("id", "end_use_date", time_of_day("end_use_date").alias("active_time"))


def active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct calendar days of use per user, with the first and last of them."""
    usage = _train(spark, folder).train_usage
    days = usage.select("id", F.to_date("end_use_date").alias("day")).distinct()
    return days.groupBy("id").agg(F.count(F.lit(1)).alias("active_days"),
                                  F.min("day").alias("first_day"),
                                  F.max("day").alias("last_day"))


def day_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usage rows per (user, day of month)."""
    usage = distinct_usage(_train(spark, folder).train_usage)
    return (usage.groupBy("id", F.dayofmonth("end_use_date").alias("dom"))
            .agg(F.count(F.lit(1)).alias("n")))


def features_rf(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The random-forest training feature table.

    It is written to ``target/features``, and the feature names to ``target/vocabulary``, so that
    other users can be scored without the training tables.
    """
    target = target or new_work_dir(spark, "features_rf")
    t = _train(spark, folder)
    fx.vocabulary_table(t.train_usage).write.parquet(f"{target}/vocabulary")
    features = fx.rf_features(t.train_usage, t.train_users, stored_vocabulary(spark, target))
    features.write.parquet(f"{target}/features")
    return spark.read.schema(features.schema).parquet(f"{target}/features")


def stored_vocabulary(spark: SparkSession, target: str) -> Column:
    """The feature names that :func:`features_rf` wrote under ``target``, as a value to use in queries."""
    return spark.read.schema("names array<string>").parquet(f"{target}/vocabulary").scalar()


def features_rf_test(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest features of the test users on the training vocabulary."""
    t = _train(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    return fx.rf_features(t.test_usage, t.test_users, vocab, labelled=False)


def features_eda(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's training feature table."""
    t = _train(spark, folder)
    return fx.eda_features(t.train_usage, t.train_users, fx.vocabulary(t.train_usage))


def features_eda_test(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's features of the test users on the training vocabulary."""
    t = _train(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    return fx.eda_features(t.test_usage, t.test_users, vocab, labelled=False)


def preview_features(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the notebook feature table in id order (a top-n report)."""
    return features_eda(spark, folder).orderBy("id").limit(n)


def usage_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """The training log cut into editing sessions, the units that sequence models of churn work on."""
    return sessions.usage_sessions(_train(spark, folder).train_usage, gap_minutes)


def snapshot_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each training subscriber 7, 14 and 21 days after subscribing."""
    t = _train(spark, folder)
    return snapshots.snapshot_features(t.train_usage, t.train_users)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How late rows reach the collector, per arrival day."""
    usage = distinct_usage(_train(spark, folder).train_usage)
    lag = F.timestamp_diff("MICROSECOND", F.col("end_use_date"), F.col("logged_at"))
    return (usage.select(F.to_date("logged_at").alias("arrival_day"), lag.alias("lag"))
            .groupBy("arrival_day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("lag") > 3_600_000_000, 1)).alias("n_late_1h"),
                 F.count(F.when(F.col("lag") > 86_400_000_000, 1)).alias("n_late_1d"),
                 floor_div(F.max("lag"), 1_000_000).alias("max_lag_seconds")))


def ingest_users(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed, deduplicated subscriber table of both exports, with quarantine and a report."""
    from churnlens.sources.ingest import ingest_users as run
    folder = folder.rstrip("/")
    return run(spark, f"{folder}/train_users.parquet", f"{folder}/test_users.parquet",
               target or new_work_dir(spark, "ingest_users"))


def ingest_usage(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed, deduplicated usage table of both logs by cohort and event day, unknown users flagged."""
    from churnlens.sources.ingest import ingest_usage as run
    folder = folder.rstrip("/")
    logs = {c: f"{folder}/{c}_usage.parquet" for c in ("train", "test")}
    exports = {c: f"{folder}/{c}_users.parquet" for c in ("train", "test")}
    return run(spark, logs, exports, target or new_work_dir(spark, "ingest_usage"))


def usage_incremental_load(spark: SparkSession, folder: str, target: str | None = None,
                           max_batches: int | None = None) -> DataFrame:
    """Append train usage to a clean table in arrival-day batches, restartable and idempotent."""
    from churnlens.sources.incremental import incremental_usage_load
    usage = _train(spark, folder).train_usage
    return incremental_usage_load(spark, usage, target or new_work_dir(spark, "usage_incremental"), max_batches)


def features_upsert(spark: SparkSession, folder: str, target: str | None = None,
                    max_batches: int | None = None) -> DataFrame:
    """Keep the random-forest feature table current by upserting the users of each arrival day."""
    from churnlens.sources.incremental import upsert_rf_features
    t = _train(spark, folder)
    return upsert_rf_features(spark, t.train_usage, t.train_users,
                              target or new_work_dir(spark, "features_upsert"), max_batches)
