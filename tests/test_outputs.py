"""Written files, saved models and random draws: exact file text, round trips and laws of chance."""

import glob

import pytest
from pyspark.sql import functions as F

from churnlens.operators import features as fx
from churnlens.operators import sampling
from churnlens.plans import features, images, models, network
from churnlens.sources import sinks
from churnlens.sources.tables import distinct_usage, load_folder


@pytest.fixture()
def no_broadcast(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def text_of(path):
    return [line for part in sorted(glob.glob(f"{path}/part-*")) for line in open(part).read().splitlines()]


def test_submission_text(spark, tmp_path):
    rows = spark.createDataFrame([(7, 1.0), (12, 0.0)], "id long, prediction double").coalesce(1)
    sinks.write_submission_csv(rows, str(tmp_path / "out"))
    assert text_of(tmp_path / "out") == ['"id","churned"', '"7","1.0"', '"12","0.0"']


def test_leaderboard_text(spark, tmp_path):
    rows = spark.createDataFrame([(7, 1.0), (12, 0.0)], "id long, prediction double").coalesce(1)
    sinks.write_leaderboard_tsv(rows, str(tmp_path / "out"))
    assert text_of(tmp_path / "out") == ["id\tchurned", "7\t1", "12\t0"]


def test_busy_account_gets_its_own_exchange_after_the_join(spark, tiny, no_broadcast):
    """The join key has more than the id, so grouping cannot reuse the partitions of the join."""
    expected = {(r.id, r.day_idx): r.n for r in features.events_per_relative_day(spark, tiny).collect()}
    plan = features.events_per_relative_day(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("SortMergeJoin")]
    assert "Exchange hashpartitioning" in above
    t = load_folder(spark, tiny)
    dates = {r.id: r.subscription_date for r in fx.typed_users(t.train_users).collect()}
    counts = {}
    for r in distinct_usage(t.train_usage).collect():
        if dates.get(r.id) and r.end_use_date:
            day = ((r.end_use_date - dates[r.id]).total_seconds() + 43200) // 86400
            counts[r.id, day] = counts.get((r.id, day), 0) + 1
    assert sum(counts.values()) == sum(expected.values())
    assert {k for k in counts} == {k for k in expected}


def test_user_usage_is_one_users_distinct_rows(spark, tiny):
    usage = distinct_usage(load_folder(spark, tiny).train_usage)
    uid = features.busiest_user(spark, tiny)
    assert sorted(map(str, features.user_usage(spark, tiny).collect())) == sorted(
        map(str, usage.where(F.col("id") == uid).collect()))


def test_loaded_forest_scores_as_the_saved_one(spark, tiny):
    both = models.model_roundtrip(spark, tiny)
    assert both.count() > 0
    assert both.where("prediction_saved <> prediction_loaded").count() == 0


def test_forest_predicts_each_holdout_user_once(spark, tiny):
    held = models.holdout_05(spark, tiny).where("part = 'holdout'").select("id")
    found = models.rf_predict(spark, tiny).select("id", "prediction").collect()
    assert sorted(r.id for r in found) == sorted(r.id for r in held.collect())
    assert {r.prediction for r in found} <= {0.0, 1.0}


def test_draws_are_uniform(spark):
    """Chi-square over 20 ids and 10,000 draws; 19 degrees of freedom stay below 50 but once in 7,000 seeds."""
    pool = spark.range(20).select("id", F.col("id").alias("idx"))
    draws = sampling.bootstrap_draws(pool, 100, 100, 0)
    counts = [r["count"] for r in draws.groupBy("id").count().collect()]
    assert sum(counts) == 10_000 and len(counts) == 20
    assert sum((n - 500) ** 2 / 500 for n in counts) < 50


def test_minibatches_carry_the_drawn_image_and_label(spark, tiny):
    batches = network.minibatches(spark, tiny, n_batches=3, batch_size=5).collect()
    assert sorted((r.batch_no, r.pos) for r in batches) == sorted(
        (r.batch_no, r.pos) for r in network.bootstrap_draws(spark, tiny, 3, 5).collect())
    store = {r.id: r.vec for r in images.image_store(spark, tiny).collect()}
    labels = {r.id: r.churned for r in images.image_labels(spark, tiny).collect()}
    assert all(len(r.vec) == 300 and list(r.vec) == [float(v) for v in store[r.id]] for r in batches)
    assert all(r.label == labels[r.id] for r in batches)


def test_stored_forest_scores_without_training_tables(spark, tiny, tmp_path):
    models.store_forest(spark, tiny, str(tmp_path / "store"))
    for name in ("test_usage", "test_users"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = models.score_with_stored_forest(spark, str(tmp_path), str(tmp_path / "store")).collect()
    named = distinct_usage(load_folder(spark, tiny).test_usage).where("feature_name is not null")
    assert {r.id: r.n_known + r.n_unknown for r in rows} == {r.id: r["count"] for r in named.groupBy("id").count().collect()}
    assert all(0 <= r.p_churn <= 1 for r in rows)


def test_importances_name_every_input_and_sum_to_one(spark, tiny):
    rows = models.rf_feature_importance(spark, tiny).collect()
    assert {r.input for r in rows if r.kind == "summary"} == set(models.RF_EXTRA)
    assert sorted(r.input for r in rows if r.kind == "feature_count") == fx.vocabulary_table(load_folder(spark, tiny).train_usage).first().names
    assert min(r.importance for r in rows) >= 0 and abs(sum(r.importance for r in rows) - 1) < 1e-9
