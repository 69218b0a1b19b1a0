import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators import features as fx
from churnlens.operators.bayes import fit_gaussian_nb
from churnlens.schemas import TRAIN_USERS, USAGE


def test_ten_thousand_and_one_feature_names(spark):
    day = dt.datetime(2025, 3, 1)
    usage = spark.createDataFrame([(i % 4, f"name {i}", 1.0, day, 1, day) for i in range(10_001)], USAGE)
    users = spark.createDataFrame([(i, None, "2025-02-01 00:00:00", None, i % 2, i) for i in range(4)], TRAIN_USERS)
    vocab = fx.vocabulary(usage)
    table = fx.rf_features(usage, users, vocab).checkpoint()
    assert [len(r.feature_counts) for r in table.collect()] == [10_001] * 4
    rows = fx.with_names(table, vocab).select("id", F.col("churned").alias("label"), fx.feature_vector(["accepted"]).alias("x")).checkpoint()
    assert {len(r.x) for r in rows.collect()} == {10_002}
    assert len(fit_gaussian_nb(rows).means[0]) == 10_002


def test_dates_of_busy_and_other_accounts(spark):
    days = [dt.datetime(2025, 3, 1) + dt.timedelta(minutes=i) for i in range(3000)]
    usage = spark.createDataFrame([(1, "Crop", 1.0, d, 1, d) for d in days] + [(2 + i, "Crop", 1.0, d, 1, d) for i, d in enumerate(days)]
                                  + [(-1, "Crop", 1.0, d, 1, d) for d in days[:900]], USAGE)
    users = spark.createDataFrame([(i, dt.datetime(2025, 2, 1)) for i in range(1, 2000)], "id long, subscription_date timestamp_ntz")
    found = fx.with_subscription(usage, users)
    counts = {(r.known, r.one): r["count"] for r in found.groupBy(
        F.col("subscription_date").isNotNull().alias("known"), (F.col("id") == 1).alias("one")).count().collect()}
    assert counts == {(True, True): 3000, (True, False): 1998, (False, False): 1002 + 900}


def test_log_is_shuffled_once_for_all_columns(spark):
    """Counts by name, means and the busiest day share one pass, and finding busy accounts takes none of whole rows."""
    start = dt.datetime(2025, 3, 1)
    uses = [(1, "Crop", 4.0, 0, 1), (1, "Crop", 2.0, 0, 0), (1, None, 6.0, 3, None),
            (1, "Blur", None, 3, 1), (1, None, 0.0, 3, 1), (2, None, 1.0, 0, 1)]
    usage = spark.createDataFrame([(i, name, took, start + dt.timedelta(days=day, seconds=k), ok, start)
                                   for k, (i, name, took, day, ok) in enumerate(uses)], USAGE)
    users = spark.createDataFrame([(1, "2025-02-01 00:00:00", "2025-03-01 00:00:00", None, 1, 0)], TRAIN_USERS)
    table = fx.rf_features(usage, users, fx.vocabulary(usage))
    rows = [(r.id, r.feature_counts, r.accepted, r.usage_duration, r.busiest_day_events) for r in table.collect()]
    assert rows == [(1, {"Blur": 1, "Crop": 2}, 0.75, 3.0, 3)]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate [" in line and "logged_at" in line for line in plan.splitlines()) == 1
