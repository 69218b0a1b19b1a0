"""Ingest, incremental load and upsert: laws, idempotence and restart after a stop."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from churnlens.functions.dates import parse_exact_timestamp
from churnlens.plans import features as jobs
from churnlens.sources.tables import distinct_usage, load_folder


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def _fresh():
    return tempfile.mkdtemp(prefix="churnlens-run-")


def test_ingest_users_laws(spark, folder):
    target = _fresh()
    table = jobs.ingest_users(spark, folder, target)
    t = load_folder(spark, folder)
    expected = (t.train_users.select("id").distinct().count()
                + t.test_users.select("id").distinct().count())
    assert table.count() == expected
    assert table.groupBy("cohort", "id").count().where(F.col("count") > 1).count() == 0
    quarantine = spark.read.parquet(f"{target}/users_quarantine")
    assert quarantine.count() == table.where(F.col("bad_dates") > 0).count()
    report = {r.cohort: r for r in spark.read.parquet(f"{target}/users_report").collect()}
    assert report["train"].n_raw == t.train_users.count()


def test_ingest_usage_laws(spark, folder):
    target = _fresh()
    table = jobs.ingest_usage(spark, folder, target)
    t = load_folder(spark, folder)
    expected = distinct_usage(t.train_usage).count() + distinct_usage(t.test_usage).count()
    assert table.count() == expected
    unknown = table.where(~F.col("known_user")).count()
    assert spark.read.parquet(f"{target}/usage_quarantine").count() == unknown
    assert unknown > 0


def test_large_days_are_split_over_files(spark, small):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    files = []
    try:
        for size in ("64MB", "2KB"):
            for key, value in (settings | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": size}).items():
                spark.conf.set(key, value)
            table = jobs.ingest_usage(spark, small, _fresh()).select("cohort", "event_day", F.input_file_name().alias("file"))
            per_day = table.groupBy("cohort", "event_day").agg(F.count_distinct("file").alias("n"))
            files.append(per_day.agg(F.max("n")).first()[0])
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert files[0] == 1 < files[1], files


def test_dates_must_match_exactly(spark):
    texts = spark.createDataFrame([("2025-03-01 10:00:00",), ("2025-03-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_exact_timestamp("t")).collect()] == [False, True]
