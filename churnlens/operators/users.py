"""Typed subscriber rows: parsed dates, cleaned device, install gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import clean_device, floor_div, nearest_days, parse_exact_timestamp
from churnlens.sources.tables import distinct_users


def typed_users(raw_users: DataFrame) -> DataFrame:
    """One row per distinct user row with parsed dates and the cleaned device.

    Columns: id, installation_date, subscription_date (timestamp_ntz or
    null), initial_device (marker removed), churned (when labelled),
    install_days (nearest whole days from installation to subscription)
    and install_months (``floor(install_days / 30)``).
    """
    users = distinct_users(raw_users)
    labelled = "churned" in users.columns
    inst = parse_exact_timestamp("installation_date")
    sub = parse_exact_timestamp("subscription_date")
    cols = [
        F.col("id"),
        inst.alias("installation_date"),
        sub.alias("subscription_date"),
        clean_device("initial_device").alias("initial_device"),
    ]
    if labelled:
        cols.append(F.col("churned"))
    typed = users.select(*cols)
    days = nearest_days("installation_date", "subscription_date")
    return typed.withColumns({
        "install_days": days,
        "install_months": floor_div(days, 30),
    })
