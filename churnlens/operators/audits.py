"""Data-quality audits of the exports and logs: they list or count, never drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import date_text_class

DATE_COLUMNS = ["installation_date", "subscription_date"]


def date_text_counts(users: DataFrame, cohort: str) -> DataFrame:
    """Per date column: how many texts are valid, null, empty or unparseable."""
    stacked = users.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), date_text_class(c).alias("kind"))
        for c in DATE_COLUMNS])).alias("s")).select("s.*")
    return (stacked.groupBy(F.lit(cohort).alias("cohort"), "column_name")
            .agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}")
                   for k in ["valid", "null", "empty", "bad"]]))


def duplicate_ids(users: DataFrame, cohort: str) -> DataFrame:
    """Ids with two or more export rows: row count and distinct versions (row_no ignored)."""
    version = F.struct(*[F.col(c) for c in users.columns if c not in ("id", "row_no")])
    return (users.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(version).alias("n_versions"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(cohort).alias("cohort"), "id", "n_rows", "n_versions"))


def orphan_usage(usage: DataFrame, users: DataFrame, cohort: str) -> DataFrame:
    """Usage ids absent from the users table, with their volume and time span."""
    return (usage.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("end_use_date").alias("first_use"),
                 F.max("end_use_date").alias("last_use"))
            .join(users.select("id"), "id", "left_anti")
            .select(F.lit(cohort).alias("cohort"), "id", "n_rows", "first_use", "last_use"))


def users_without_usage(users: DataFrame, usage: DataFrame, cohort: str) -> DataFrame:
    """Distinct users that never occur in the usage log."""
    churned = F.col("churned") if "churned" in users.columns else F.lit(None).cast("int")
    return (users.select("id", churned.alias("churned")).distinct()
            .join(usage.select("id").distinct(), "id", "left_anti")
            .select(F.lit(cohort).alias("cohort"), "id", "churned"))
