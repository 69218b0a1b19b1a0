"""Churn forecasts built from several fitted models: a replay of past weeks, and a combined submission."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import evaluation as ev
from churnlens.operators import features as fx
from churnlens.operators import models as ml
from churnlens.operators.bayes import fit_gaussian_nb
from churnlens.operators.snapshots import snapshot_features
from churnlens.operators.users import typed_users
from churnlens.plans.models import EDA_EXTRA, RF_EXTRA, cross_validated, materialised, model_rows
from churnlens.session import new_work_dir
from churnlens.sources import sinks
from churnlens.sources.tables import load_folder

SNAPSHOT_EXTRA = ["n_uses", "active_days", "accepted", "usage_duration", "days_since_use"]
SNAPSHOT_DAY = 7
# Days after subscribing from which it is known whether a subscriber has churned.
SETTLED_AFTER = 29

BASE_MODELS = ["p_forest", "p_logistic", "p_bayes"]


def churn_backtest(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """One row per past week: how well a forest fitted on what was settled by then finds the week's churned subscribers.

    A week's forest sees subscribers as they were seven days after subscribing, and only those
    whose outcome was known when the week began.  Weeks without such subscribers of both
    classes, or without anyone to predict, have no row.
    """
    t = load_folder(spark, folder)
    monday = lambda time: F.trunc(F.to_date(time), "week")
    settled = F.col("cutoff") + F.make_dt_interval(F.lit(SETTLED_AFTER - SNAPSHOT_DAY))
    just_before = settled - F.expr("interval 1 microsecond")
    rows = materialised(snapshot_features(t.train_usage, t.train_users, (SNAPSHOT_DAY,)).withColumns(
        {"week": monday("cutoff"), "usable_from": F.date_add(monday(just_before), 7)}))

    known = rows.groupBy("usable_from", "churned").count().collect()  # a few rows for each week
    scores = []
    for week in sorted(r.week for r in rows.select("week").distinct().collect()):
        sizes = {c: sum(r["count"] for r in known if r.usable_from <= week and r.churned == c) for c in (0, 1)}
        if all(sizes.values()):
            found = _predict_week(rows, week, seed)
            scores.append(found.select(F.lit(week).alias("week_start"), F.lit(sum(sizes.values())).cast("bigint").alias("n_train"), "*"))
    if not scores:
        return spark.createDataFrame([], "week_start date, n_train bigint, n_test bigint, n_churned bigint, tp bigint, fp bigint, f1 double")
    return reduce(DataFrame.unionByName, scores)


def _predict_week(rows: DataFrame, week: dt.date, seed: int) -> DataFrame:
    rows = rows.withColumn("churned", F.col("churned").cast("double"))
    train, test = rows.where(F.col("usable_from") <= week), rows.where(F.col("week") == week)
    vocab = fx.vocabulary(train.select(F.explode(F.map_keys("feature_counts")).alias("feature_name")))
    forest = ml.fit_forest(materialised(model_rows(train, vocab, SNAPSHOT_EXTRA, True)), seed=seed)
    found = ml.score(forest, model_rows(test, vocab, SNAPSHOT_EXTRA, True), ["label"])
    counts = ev.confusion_counts(found).withColumn("n_churned", F.col("tp") + F.col("fn"))
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("n_churned")), F.lit(0.0))
    return materialised(counts.select(F.col("n").alias("n_test"), "n_churned", "tp", "fp", f1.alias("f1")))


def _model_inputs(usage: DataFrame, users: DataFrame, vocab: Column, labelled: bool) -> tuple[DataFrame, DataFrame]:
    """Inputs of the forest and of the other models, from one pass over the log; of labelled users only if ``labelled``."""
    table = fx.rf_features(usage, users, vocab, labelled).withColumnRenamed("delta_date", "delta_months")
    if labelled:
        table = table.where(F.col("churned").isNotNull())
    table = fx.user_gap(typed_users(users), table, "install_days", False)
    extra = ["delta_months" if c == "delta_date" else c for c in RF_EXTRA]
    others = [c for c in EDA_EXTRA if c not in extra]
    rows = materialised(model_rows(table, vocab, extra + others, labelled))
    # Both sets begin with the counts and acceptance.
    shared = F.size("x") - len(extra + others) + 1
    return (rows.withColumn("x", F.slice("x", 1, F.size("x") - len(others))),
            rows.withColumn("x", F.concat(F.slice("x", F.lit(1), shared), F.slice("x", -len(others), len(others)))))


def ensemble_submission(spark: SparkSession, folder: str, seed: int = 0, folds: int = 3, target: str | None = None) -> DataFrame:
    """Forest, logistic regression and naive Bayes combined into one churn probability for every test user.

    How they are combined, and the cut-off from which a user counts as churned, is learned from
    training users that the models had not seen; the models are then fitted again on all of
    them.  The submission is written to ``target/submission``.
    """
    target = target or new_work_dir(spark, "ensemble_submission")
    t = load_folder(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    forest_rows, other_rows = _model_inputs(t.train_usage, t.train_users, vocab, True)
    forest_test, other_test = _model_inputs(t.test_usage, t.test_users, vocab, False)

    fits = {"p_forest": (lambda rows: ml.fit_forest(rows, seed=seed), ml.score, forest_rows, forest_test),
            "p_logistic": (ml.fit_logistic, ml.score, other_rows, other_test),
            "p_bayes": (fit_gaussian_nb, lambda model, rows, keep: model.transform(rows).select(*keep, "prediction", "p_churn"),
                        other_rows, other_test)}
    unseen, final = [], []
    for name, (fit, score, train, test) in fits.items():
        held_out = cross_validated(train, fit, folds, seed, score)
        unseen.append(held_out.select("id", *(["label"] if not unseen else []), F.col("p_churn").alias(name)))
        final.append(score(fit(train), test, ["id"]).select("id", F.col("p_churn").alias(name)))
    together = lambda parts: materialised(reduce(lambda a, b: a.join(b, "id"), parts).withColumn("x", F.array(*BASE_MODELS)))

    unseen = together(unseen)
    combine = ml.fit_logistic(unseen)
    cutoff = ev.best_cutoff(ml.score(combine, unseen, ["label"]), score="p_churn")
    scored = ml.score(combine, together(final), ["id", *BASE_MODELS]).select("id", *BASE_MODELS, "p_churn", F.lit(cutoff).alias("cutoff"))
    scored = materialised(scored.withColumn("churned", (F.col("p_churn") >= F.col("cutoff")).cast("int")))
    sinks.write_submission_csv(scored, f"{target}/submission", label_col="churned")
    return scored
