"""Daily usage shares and per-user usage images of the training users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import day_of_month_slot
from churnlens.operators import images as im
from churnlens.operators.users import typed_users
from churnlens.session import new_work_dir
from churnlens.sources import sinks
from churnlens.sources.tables import distinct_usage, load_folder


def _parts(spark: SparkSession, folder: str):
    t = load_folder(spark, folder)
    return distinct_usage(t.train_usage), typed_users(t.train_users), t


def feature_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """The training vocabulary numbered by first appearance in time."""
    usage, _, _ = _parts(spark, folder)
    return im.feature_vocab(usage)


def daily_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Total usage duration and rows per user and calendar day."""
    usage, _, _ = _parts(spark, folder)
    return im.daily_duration(im.daily_grain(usage))


def daily_feature_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Usage duration per user, calendar day and feature."""
    usage, _, _ = _parts(spark, folder)
    return im.daily_feature_duration(im.daily_grain(usage))


def daily_feature_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's share of a user's total usage duration of a day."""
    usage, _, _ = _parts(spark, folder)
    return im.daily_feature_share(im.daily_grain(usage))


def day_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Image row of each active day 0..7 after subscription (7 folded onto 6)."""
    usage, users, _ = _parts(spark, folder)
    subs = users.where(F.col("subscription_date").isNotNull()).select(
        "id", F.to_date("subscription_date").alias("sub_day"))
    return im.day_slots(im.active_user_days(usage), subs)


def day_slot_mod30(spark: SparkSession, folder: str) -> DataFrame:
    """The day-of-month slot formula: (day of month - subscription day of month) mod 30."""
    usage, users, _ = _parts(spark, folder)
    subs = users.where(F.col("subscription_date").isNotNull()).select(
        "id", F.to_date("subscription_date").alias("sub_day"))
    days = im.active_user_days(usage).join(subs, "id")
    return days.select("id", "day", day_of_month_slot("day", "sub_day").cast("int").alias("slot30"))


def _cells(usage: DataFrame, users: DataFrame):
    subs = im.image_users(users, usage)
    slots = im.day_slots(im.active_user_days(usage), subs)
    shares = im.daily_feature_share(im.daily_grain(usage))
    vocab = im.feature_vocab(usage)
    return subs, im.slot_cells(slots, shares, vocab)


def user_image_dense(spark: SparkSession, folder: str) -> DataFrame:
    """The dense first-week grid (7 x |V|) of every image user."""
    usage, users, _ = _parts(spark, folder)
    subs, cells = _cells(usage, users)
    return im.dense_image(subs, cells, im.feature_vocab(usage).count())


def image_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(id, vec): the flattened 30 x 10 network image of every image user."""
    usage, users, _ = _parts(spark, folder)
    subs, cells = _cells(usage, users)
    return im.image_vectors(subs, cells)


def user_image(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 x 10 network image of every image user as (id, slot, feature_ord, intensity)."""
    return im.image_cells(image_vectors(spark, folder))


def user_image_one(spark: SparkSession, folder: str, uid: int | None = None) -> DataFrame:
    """The 30 x 10 image of one user; by default the user with the most usage rows."""
    if uid is None:
        from churnlens.plans.features import busiest_user
        uid = busiest_user(spark, folder)
    return user_image(spark, folder).where(F.col("id") == F.lit(uid).cast("bigint"))


def image_store(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every image as a flat vector to a parquet table and return the table read back."""
    target = target or new_work_dir(spark, "image_store")
    sinks.write_image_table(im.storable(image_vectors(spark, folder)), target)
    return sinks.read_image_table(spark, target)


def image_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each image user's churn label."""
    usage, users, _ = _parts(spark, folder)
    subs = im.image_users(users, usage)
    return subs.join(users.select("id", "churned"), "id").select("id", F.col("churned").cast("int"))
