"""Ingest of raw exports and logs into typed, deduplicated tables with quarantine.

Users: both exports are read with explicit schemas, the row-number column is
dropped, exact repeats are removed, date texts are parsed strictly and the
device marker is stripped.  Rows with unparseable (present, non-empty) date
texts are copied to a quarantine table; they stay in the subscriber table
with null dates.  A small report counts the repeated rows removed.

Usage: both logs are read with explicit schemas, exact repeats are removed,
every other row is kept as stored.  The table is partitioned by cohort and
event day.  Adaptive execution splits the write of a large day into tasks of
its advisory partition size and joins small days in one, so the number of
files follows the data, and a hot account or day never lands in a single task.  Rows whose id is unknown to the same cohort's export are
flagged and copied to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schemas
from churnlens.functions import clean_device, parse_exact_timestamp
from churnlens.sources.tables import distinct_usage, read_usage, read_users

USER_COLUMNS = ["cohort", "id", "installation_date", "subscription_date", "initial_device",
                "churned", "bad_dates"]
USAGE_COLUMNS = ["cohort", *schemas.USAGE_COLUMNS, "event_day", "known_user"]


def _typed_users(raw: DataFrame, cohort: str) -> DataFrame:
    users = raw.drop("row_no").distinct()
    churned = F.col("churned") if "churned" in users.columns else F.lit(None).cast("int")

    def bad(c):
        return (F.col(c).isNotNull() & (F.col(c) != "") & parse_exact_timestamp(c).isNull()).cast("int")

    return users.select(
        F.lit(cohort).alias("cohort"), "id",
        parse_exact_timestamp("installation_date").alias("installation_date"),
        parse_exact_timestamp("subscription_date").alias("subscription_date"),
        clean_device("initial_device").alias("initial_device"),
        churned.cast("int").alias("churned"),
        (bad("installation_date") + bad("subscription_date")).alias("bad_dates"))


def ingest_users(spark: SparkSession, train_path: str, test_path: str, target: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write ``target/users`` (by cohort), ``target/users_quarantine`` and ``target/users_report``.

    Returns the subscriber table read back.
    """
    raws = {"train": read_users(spark, train_path, True, fmt),
            "test": read_users(spark, test_path, False, fmt)}
    typed = None
    report = None
    for cohort, raw in raws.items():
        t = _typed_users(raw, cohort)
        typed = t if typed is None else typed.unionByName(t)
        counts = raw.agg(F.count(F.lit(1)).alias("n_raw")).select(F.lit(cohort).alias("cohort"), "n_raw")
        report = counts if report is None else report.unionByName(counts)
    typed.write.partitionBy("cohort").parquet(f"{target}/users")
    table = spark.read.parquet(f"{target}/users").select(*USER_COLUMNS)
    table.where(F.col("bad_dates") > 0).write.parquet(f"{target}/users_quarantine")
    kept = table.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_kept"))
    (report.join(kept, "cohort", "left")
     .withColumn("n_repeats_removed", F.col("n_raw") - F.coalesce(F.col("n_kept"), F.lit(0)))
     .write.parquet(f"{target}/users_report"))
    return table


def ingest_usage(spark: SparkSession, logs: dict[str, str], exports: dict[str, str], target: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write ``target/usage`` (by cohort and event_day) and ``target/usage_quarantine``.

    ``logs`` and ``exports`` map cohort names to the usage log and user
    export paths.  Returns the usage table read back.
    """
    parts = None
    for cohort, path in logs.items():
        usage = distinct_usage(read_usage(spark, path, fmt))
        known = (read_users(spark, exports[cohort], cohort == "train", fmt)
                 .select("id").distinct().withColumn("known_user", F.lit(True)))
        part = (usage.join(known, "id", "left")
                .select(F.lit(cohort).alias("cohort"), *schemas.USAGE_COLUMNS,
                        F.to_date("end_use_date").alias("event_day"),
                        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user")))
        parts = part if parts is None else parts.unionByName(part)
    (parts.hint("rebalance", "cohort", "event_day")
     .write.partitionBy("cohort", "event_day").parquet(f"{target}/usage"))
    table = read_usage_table(spark, f"{target}/usage")
    table.where(~F.col("known_user")).write.partitionBy("cohort").parquet(f"{target}/usage_quarantine")
    return table


def read_usage_table(spark: SparkSession, path: str) -> DataFrame:
    """The ingested usage table with its columns in order."""
    return spark.read.parquet(path).select(*USAGE_COLUMNS)
