"""Alerts for subscribers who have stopped using the app, kept current as usage arrives.

The stream keeps only the first and last use of every id in each period of ``quiet_days``.
Two uses in one period are never further apart than that, so every longer silence lies
between two periods and these times suffice to find it.  Late and repeated rows change a
first or last use or nothing at all; no row is ever too late, and the state grows with
active users and weeks, not with usage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import floor_div, micros_between
from churnlens.functions.dates import DAY_US
from churnlens.operators.users import typed_users
from churnlens.streaming import usage_stream as us


def lapse_alerts(spark: SparkSession, landing: str, users_raw: DataFrame, target: str, quiet_days: int = 7,
                 files_per_trigger: int | None = None) -> DataFrame:
    """(id, last_active, alert_at, returned_at): subscribers silent for ``quiet_days`` by the newest use of anyone.

    Reads what has landed since the last run with the same ``target``, and returns the alerts
    that now hold: an alert disproved by a late row is gone, and one whose subscriber came
    back carries the time.  Subscribing counts as activity; uses before it do not.
    """
    since_epoch = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), "end_use_date")
    updates = (us.read_usage_stream(spark, landing, files_per_trigger)
               .groupBy("id", floor_div(since_epoch, quiet_days * DAY_US).alias("period"))
               .agg(F.min("end_use_date").alias("first"), F.max("end_use_date").alias("last")))
    active = us.run_to_changelog(updates, target, f"active_periods_{quiet_days}", ["id", "period"])

    subscribed = typed_users(users_raw).where("subscription_date is not null").select("id", "subscription_date")
    uses = active.join(subscribed, "id").where("last > subscription_date").select(
        "id", F.greatest("first", "subscription_date").alias("first"), "last")
    times = uses.unionByName(subscribed.select("id", F.col("subscription_date").alias("first"), F.col("subscription_date").alias("last")))
    following = F.lead("first").over(Window.partitionBy("id").orderBy("first", "last"))
    alerts = times.select("id", F.col("last").alias("last_active"), (F.col("last") + F.make_dt_interval(F.lit(quiet_days))).alias("alert_at"),
                          following.alias("returned_at"))
    newest = active.agg(F.max("last")).scalar()
    return alerts.where((F.col("alert_at") <= newest) & (F.col("returned_at").isNull() | (F.col("returned_at") > F.col("alert_at"))))
