"""Lapse alerts do not depend on how usage arrives, and late rows withdraw them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlens import schemas
from churnlens.plans.reference_sql import reference_sql
from churnlens.sources.tables import load_folder
from churnlens.streaming.lapse_alerts import lapse_alerts
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_any_order_of_arrival(spark, data_root, tmp_path, name):
    folder, landing = os.path.join(data_root, name), f"{tmp_path}/landing"
    t = load_folder(spark, folder)
    halves = F.pmod(F.xxhash64("end_use_date", "id"), F.lit(2))
    for half in (1, 0):  # stopped and resumed after a random half of the rows
        t.train_usage.where(halves == half).repartition(6).write.mode("append").parquet(landing)
        alerts = lapse_alerts(spark, landing, t.train_users, f"{tmp_path}/out", files_per_trigger=4)
    assert_same(alerts, duck(folder), reference_sql("stream_lapse_alerts"))


def test_late_row_withdraws_an_alert(spark, tmp_path):
    users = spark.createDataFrame([(1, None, "2025-03-01 00:00:00", None, 0, 1), (2, None, "NaT", None, 0, 2)], schemas.TRAIN_USERS)
    day = lambda d: dt.datetime(2025, 3, d)

    def after(*uses):
        rows = [(i, "Crop", 1.0, day(d), 1, day(20)) for i, d in uses]
        spark.createDataFrame(rows, schemas.USAGE).write.mode("append").parquet(f"{tmp_path}/landing")
        found = lapse_alerts(spark, f"{tmp_path}/landing", users, f"{tmp_path}/out").orderBy("last_active").collect()
        return [(r.id, r.last_active.day, r.returned_at and r.returned_at.day) for r in found]

    assert after((2, 8)) == [(1, 1, None)]
    assert after((1, 12)) == [(1, 1, 12)]
    assert after((1, 5), (1, 5)) == []
    assert after((3, 19)) == [(1, 12, None)]
