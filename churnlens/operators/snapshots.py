"""What was known of a subscriber some days after subscribing.

A usage row counts from the first snapshot by which it had both happened and reached the
collector.  Rows are summed by that snapshot first; later snapshots then add up these sums,
so no usage row is repeated for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import floor_div, micros_between
from churnlens.functions.dates import DAY_US
from churnlens.operators.features import with_subscription
from churnlens.operators.users import typed_users
from churnlens.sources.tables import distinct_usage

KEY = ["id", "snapshot_day"]


def snapshot_features(usage_raw: DataFrame, users_raw: DataFrame, snapshot_days: tuple[int, ...] = (7, 14, 21)) -> DataFrame:
    """One row per subscriber with a real subscription date and each of ``snapshot_days`` that the log covers.

    Only usage that had happened and arrived before ``cutoff`` counts, so later rows never
    change a snapshot.  Subscribers without usage get an empty map, zero counts and nulls.
    """
    days = sorted(snapshot_days)
    users = typed_users(users_raw).where("subscription_date is not null")
    log_end = usage_raw.agg(F.max("logged_at")).scalar()
    cutoff = F.col("subscription_date") + F.make_dt_interval("snapshot_day")
    rows = (users.select("id", "churned", "subscription_date", F.explode(F.array(*map(F.lit, days))).alias("snapshot_day"))
            .select(*KEY, "churned", cutoff.alias("cutoff")).where(F.col("cutoff") <= log_end))

    known_after = micros_between("subscription_date", F.greatest("end_use_date", "logged_at"))
    first = F.coalesce(*[F.when(known_after < d * DAY_US, d) for d in days])
    sums = (with_subscription(distinct_usage(usage_raw), users).withColumn("first", first).where("first is not null")
            .groupBy("id", "first", "feature_name", F.to_date("end_use_date").alias("day"))
            .agg(F.count("*").alias("n"), F.max("end_use_date").alias("last"),
                 *[f(c).alias(f"{c}_{name}") for c in ("accepted", "usage_duration") for name, f in (("sum", F.sum), ("n", F.count))]))
    later = F.filter(F.array(*map(F.lit, days)), lambda d: d >= F.col("first"))
    seen = sums.withColumn("snapshot_day", F.explode(later))

    mean = lambda c: F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).cast("double").alias(c)
    totals = seen.groupBy(*KEY).agg(F.sum("n").alias("n_uses"), F.count_distinct("day").alias("active_days"),
                                    mean("accepted"), mean("usage_duration"), F.max("last").alias("last"))
    counts = (seen.where("feature_name is not null").groupBy(*KEY, "feature_name").agg(F.sum("n").alias("n"))
              .groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("feature_name", "n"))).alias("feature_counts")))
    none = F.lit(0).cast("bigint")
    return rows.join(totals, KEY, "left").join(counts, KEY, "left").select(
        *KEY, "cutoff", F.coalesce("n_uses", none).alias("n_uses"),
        F.coalesce("feature_counts", F.create_map().cast("map<string,bigint>")).alias("feature_counts"),
        F.coalesce("active_days", none).alias("active_days"), "accepted", "usage_duration",
        floor_div(micros_between("last", "cutoff"), DAY_US).alias("days_since_use"), "churned")
