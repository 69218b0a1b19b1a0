"""Hold-out splits, churn models, their scored reports and submission files."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import evaluation as ev
from churnlens.operators import features as fx
from churnlens.operators import models as ml
from churnlens.operators import neighbours as nn
from churnlens.operators.bayes import fit_gaussian_nb
from churnlens.operators.cell_index import approx_knn
from churnlens.operators.sampling import hash_split, hash_uniform
from churnlens.operators.sequences import churn_by_sequence
from churnlens.plans.features import features_rf, stored_vocabulary
from churnlens.session import ensure_checkpoint_dir, new_work_dir
from churnlens.sources import sinks
from churnlens.sources.tables import distinct_usage, load_folder, read_usage, read_users

RF_EXTRA = ["accepted", "delta_date", "usage_duration", "busiest_day_events"]
EDA_EXTRA = ["accepted", "delta_date"]
RF_HOLDOUT, RF_SEED = 0.05, 0
EDA_HOLDOUT, EDA_SEED = 0.20, 42


# ---------------------------------------------------------------- inputs

def model_rows(features: DataFrame, vocab: Column, extra: list[str], labelled: bool) -> DataFrame:
    """(id, x, [label]): the counts of all names in ``vocab`` and the ``extra`` columns as one array, nulls as 0."""
    cols = [F.col("id"), fx.feature_vector(extra).alias("x")]
    if labelled:
        cols.append(F.col("churned").alias("label"))
    return fx.with_names(features, vocab).select(*cols)


def rf_split(spark: SparkSession, folder: str, seed=RF_SEED) -> DataFrame:
    """(id, part, churned, x): labelled random-forest rows with a 5 % hold-out."""
    t = load_folder(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    feats = fx.rf_features(t.train_usage, t.train_users, vocab).where(F.col("churned").isNotNull())
    rows = model_rows(feats, vocab, RF_EXTRA, True).withColumn("churned", F.col("label"))
    return hash_split(rows, RF_HOLDOUT, seed)


def eda_split(spark: SparkSession, folder: str, seed=EDA_SEED) -> DataFrame:
    """(id, part, churned, label, x): labelled notebook rows with a 20 % hold-out (seed 42)."""
    t = load_folder(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    feats = fx.eda_features(t.train_usage, t.train_users, vocab).where(F.col("churned").isNotNull())
    rows = model_rows(feats, vocab, EDA_EXTRA, True).withColumn("churned", F.col("label"))
    return hash_split(rows, EDA_HOLDOUT, seed)


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def holdout_05(spark: SparkSession, folder: str, seed: int = RF_SEED) -> DataFrame:
    """Random-forest rows split 95 / 5 by a hash of (seed, id)."""
    return rf_split(spark, folder, seed).select("id", "part", "churned")


def holdout_20(spark: SparkSession, folder: str) -> DataFrame:
    """Notebook rows split 80 / 20 by a hash of (42, id)."""
    return eda_split(spark, folder).select("id", "part", "churned")


# ---------------------------------------------------------------- notebook models

def _gnb(split: DataFrame) -> DataFrame:
    train = split.where(F.col("part") == "train")
    model = fit_gaussian_nb(train)
    hold = split.where(F.col("part") == "holdout")
    return model.transform(hold).select("id", "label", "prediction", "p_churn")


def gnb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes fitted on the 80 % part, predicting the hold-out."""
    return _gnb(materialised(eda_split(spark, folder)))


def gnb_ml(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes by the ready-made trainer beside the fit of :func:`gnb_predict`, user by user.

    Both are fitted on the same rows, neither with numbers of the other.
    """
    split = materialised(eda_split(spark, folder))
    model = ml.fit_naive_bayes(split.where(F.col("part") == "train"))
    found = ml.score(model, split.where(F.col("part") == "holdout"), ["id", "label"])
    other = _gnb(split).select("id", F.col("prediction").alias("prediction_ref"), F.col("p_churn").alias("p_churn_ref"))
    return found.join(other, "id").withColumn("same", F.col("prediction") == F.col("prediction_ref"))


def _lr(split: DataFrame) -> DataFrame:
    model = ml.fit_logistic(split.where(F.col("part") == "train"))
    return ml.score(model, split.where(F.col("part") == "holdout"), ["id", "label"])


def lr_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial L2 logistic regression (C = 1, unscaled) on the 80 % part."""
    return _lr(materialised(eda_split(spark, folder)))


def _svm(split: DataFrame) -> DataFrame:
    model = ml.fit_kernel_svm(split.where(F.col("part") == "train"))
    return model.transform(split.where(F.col("part") == "holdout"), ["id", "label"])


def svm_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate RBF-kernel SVM (gamma = 1/p, C = 1) on the 80 % part."""
    return _svm(materialised(eda_split(spark, folder)))


def _knn(split: DataFrame, k: int, approx: bool = False) -> DataFrame:
    train = split.where(F.col("part") == "train").select("id", "label", "x")
    hold = split.where(F.col("part") == "holdout").select("id", "label", "x")
    search = approx_knn if approx else nn.exact_knn
    return search(hold, train, k), hold


def knn1_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest training neighbour (Euclidean, unscaled, ties to the smaller id) of each hold-out user."""
    found, hold = _knn(materialised(eda_split(spark, folder)), 1)
    first = found.where(F.col("rank") == 1).select(F.col("qid").alias("id"), F.col("nid").alias("neighbour_id"),
                                                   F.col("nlabel").cast("double").alias("prediction"))
    return hold.select("id", F.col("label").cast("double").alias("label")).join(first, "id", "left")


def _knn5(split: DataFrame) -> DataFrame:
    found, hold = _knn(split, 5)
    return nn.vote(found, hold)


def knn5_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Majority vote of the 5 nearest training users of each hold-out user."""
    return _knn5(materialised(eda_split(spark, folder)))


def knn_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Five-neighbour vote among the training users in the cells around each hold-out user."""
    found, hold = _knn(materialised(eda_split(spark, folder)), 5, approx=True)
    return nn.vote(found, hold)


# ---------------------------------------------------------------- reports on naive Bayes

def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the naive Bayes hold-out predictions."""
    return ev.confusion_matrix(gnb_predict(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and averaged precision / recall / F1 of the naive Bayes hold-out predictions."""
    return ev.classification_report(gnb_predict(spark, folder))


def prf_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Macro precision, recall and F-score of the naive Bayes hold-out predictions."""
    return ev.prf_macro(gnb_predict(spark, folder))


def f1_churned(spark: SparkSession, folder: str) -> DataFrame:
    """Churned-class precision, recall and F1 of the naive Bayes hold-out predictions."""
    return ev.churn_f1(gnb_predict(spark, folder))


def metric_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Training-loop precision of the naive Bayes hold-out predictions."""
    return ev.loop_precision(gnb_predict(spark, folder))


def metric_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Training-loop recall of the naive Bayes hold-out predictions."""
    return ev.loop_recall(gnb_predict(spark, folder))


def metric_fbeta(spark: SparkSession, folder: str, beta: float = 1.0) -> DataFrame:
    """Training-loop F-beta of the naive Bayes hold-out predictions."""
    return ev.loop_fbeta(gnb_predict(spark, folder), beta)


def metric_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Training-loop F-measure (F-beta with beta 1)."""
    return ev.loop_fbeta(gnb_predict(spark, folder), 1.0).select(F.col("fbeta").alias("fmeasure"))


def metric_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the naive Bayes hold-out predictions."""
    return ev.accuracy(gnb_predict(spark, folder))


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out users per predicted class."""
    return ev.prediction_counts(gnb_predict(spark, folder))


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report of the naive Bayes hold-out predictions."""
    return ev.model_report(gnb_predict(spark, folder))


def roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the five-neighbour churn score."""
    return ev.roc_points(knn5_predict(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the five-neighbour churn score."""
    return ev.roc_auc(knn5_predict(spark, folder))


def eda_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes, logistic regression, RBF SVM, 1-NN and 5-NN on one hold-out, one report row each."""
    split = materialised(eda_split(spark, folder))
    found, hold = _knn(split, 5)
    runs = {"gnb": _gnb(split), "lr": _lr(split), "svm": _svm(split),
            "knn1": nn.vote(found.where("rank = 1"), hold), "knn5": nn.vote(found, hold)}
    out = None
    for name, preds in runs.items():
        row = ev.model_report(materialised(preds)).select(F.lit(name).alias("model"), "*")
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- random-forest job

def _forest(split: DataFrame, seed: int) -> DataFrame:
    model = ml.fit_forest(split.where(F.col("part") == "train"), seed=seed)
    return ml.score(model, split.where(F.col("part") == "holdout"), ["id", "label"])


def rf_predict(spark: SparkSession, folder: str, seed: int = RF_SEED) -> DataFrame:
    """Random forest (100 trees, depth 3) fitted on the 95 % part, predicting the 5 % hold-out."""
    return _forest(materialised(rf_split(spark, folder, seed)), seed)


def cross_validated(rows: DataFrame, fit, folds: int, seed: int, score=ml.score) -> DataFrame:
    """(id, label, prediction, p_churn): each of ``rows`` predicted by a model that never saw it.

    A user's fold depends on seed and id alone.  ``fit`` gets the rows of all other folds, and
    ``score`` its model, the rows of the fold and the columns to keep.
    """
    fold = F.floor(hash_uniform(seed, "id") * folds).cast("int")
    rows = materialised(rows.withColumn("fold", fold))
    parts = [score(fit(rows.where(F.col("fold") != k)), rows.where(F.col("fold") == k), ["id", "label"]) for k in range(folds)]
    return reduce(DataFrame.unionByName, parts)


def rf_tuning(spark: SparkSession, folder: str, seed: int = RF_SEED, folds: int = 3,
              max_depths: tuple[int, ...] = (3, 5, 8), target: str | None = None) -> DataFrame:
    """Choose the forest's depth by the F1 of the churned class over all users, each predicted by a forest that never saw it.

    The chosen depth is fitted again on all users and that forest saved as ``target/forest``.
    """
    target = target or new_work_dir(spark, "rf_tuning")
    t = load_folder(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    labelled = fx.rf_features(t.train_usage, t.train_users, vocab).where(F.col("churned").isNotNull())
    rows = materialised(model_rows(labelled, vocab, RF_EXTRA, True))
    runs = []
    for depth in max_depths:
        found = cross_validated(rows, lambda train: ml.fit_forest(train, max_depth=depth, seed=seed), folds, seed)
        runs.append(found.select(F.lit(depth).alias("max_depth"), "label", "prediction"))
    churned, predicted = F.col("label") == 1, F.col("prediction") == 1
    counts = reduce(DataFrame.unionByName, runs).groupBy("max_depth").agg(
        F.count("*").alias("n_users"), F.count_if(churned).alias("n_churned"), F.count_if(predicted & churned).alias("tp"),
        F.count_if(predicted & ~churned).alias("fp"))
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("n_churned")), F.lit(0.0))
    scores = materialised(counts.withColumn("f1", f1))
    best = scores.orderBy(F.desc("f1"), "max_depth").first()
    if best:
        ml.fit_forest(rows, max_depth=best.max_depth, seed=seed).write().save(f"{target}/forest")
    return scores.withColumn("chosen", F.col("max_depth") == (best.max_depth if best else None))


def sequence_churn_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Churn of test users from the order in which they use features."""
    t = load_folder(spark, folder)
    return churn_by_sequence(distinct_usage(t.train_usage), t.train_users, distinct_usage(t.test_usage))


def rf_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of the random forest on its hold-out."""
    return ev.classification_report(materialised(rf_predict(spark, folder)))


def _forest_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, Column]:
    """Inputs of all labelled users and of all test users, and the names that they count."""
    t = load_folder(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    train = fx.rf_features(t.train_usage, t.train_users, vocab).where(F.col("churned").isNotNull())
    test = fx.rf_features(t.test_usage, t.test_users, vocab, labelled=False)
    return materialised(model_rows(train, vocab, RF_EXTRA, True)), materialised(model_rows(test, vocab, RF_EXTRA, False)), vocab


def _fit_full_forest(spark: SparkSession, folder: str, seed: int = RF_SEED):
    train, test, vocab = _forest_rows(spark, folder)
    return ml.fit_forest(train, seed=seed), test, vocab


def score_test_users(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest fitted on all labelled users, scoring every test user."""
    model, test, _ = _fit_full_forest(spark, folder)
    return ml.score(model, test, ["id"])


def model_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the fitted forest, load it back and score the test users with both."""
    model, test, _ = _fit_full_forest(spark, folder)
    target = target or new_work_dir(spark, "model_roundtrip")
    model.write().save(target)
    loaded = RandomForestClassificationModel.load(target)
    saved = ml.score(model, test, ["id"]).select("id", F.col("prediction").alias("prediction_saved"))
    again = ml.score(loaded, test, ["id"]).select("id", F.col("prediction").alias("prediction_loaded"))
    return saved.join(again, "id")


def rf_submission(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole forest job: features, hold-out report, refit on all, score test users, write the CSV.

    The hold-out report is written beside the submission as parquet.
    """
    target = target or new_work_dir(spark, "rf_submission")
    train, test, _ = _forest_rows(spark, folder)
    found = materialised(_forest(hash_split(train, RF_HOLDOUT, RF_SEED), RF_SEED))
    ev.classification_report(found).write.parquet(f"{target}/holdout_report")
    sinks.write_submission_csv(ml.score(ml.fit_forest(train, seed=RF_SEED), test, ["id"]), f"{target}/submission")
    return sinks.read_submission_csv(spark, f"{target}/submission")


def leaderboard_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Naive Bayes fitted on the 80 % part scores the test users; written as a TSV and read back."""
    t = load_folder(spark, folder)
    vocab = fx.vocabulary(t.train_usage)
    split = materialised(eda_split(spark, folder))
    model = fit_gaussian_nb(split.where(F.col("part") == "train"))
    test = model_rows(fx.eda_features(t.test_usage, t.test_users, vocab, labelled=False),
                       vocab, EDA_EXTRA, False)
    target = target or new_work_dir(spark, "leaderboard_export")
    sinks.write_leaderboard_tsv(model.transform(test), target)
    return sinks.read_leaderboard_tsv(spark, target)


# ---------------------------------------------------------------- stored forest

def store_forest(spark: SparkSession, folder: str, target: str, seed: int = RF_SEED) -> None:
    """Write the training feature table, the feature names and the forest fitted on them under ``target``."""
    labelled = features_rf(spark, folder, target).where("churned is not null")
    rows = model_rows(labelled, stored_vocabulary(spark, target), RF_EXTRA, True)
    ml.fit_forest(rows, seed=seed).write().save(f"{target}/forest")


def score_with_stored_forest(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Score the test users with what :func:`store_forest` wrote, without the training tables.

    ``n_known`` and ``n_unknown`` count a user's rows whose feature name the forest has and has not seen.
    """
    forest = RandomForestClassificationModel.load(f"{source}/forest")
    vocab = stored_vocabulary(spark, source)
    usage = read_usage(spark, f"{folder}/test_usage.parquet")
    users = read_users(spark, f"{folder}/test_users.parquet", labelled=False)
    rows = model_rows(fx.rf_features(usage, users, vocab, labelled=False), vocab, RF_EXTRA, False)
    known = F.array_contains(vocab, F.col("feature_name"))
    seen = (distinct_usage(usage).where("feature_name is not null").groupBy("id")
            .agg(F.count_if(known).alias("n_known"), F.count_if(~known).alias("n_unknown")))
    return seen.join(ml.score(forest, rows, ["id"]), "id")


def stored_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the forest once, then score the test users from the store alone."""
    target = new_work_dir(spark, "stored_forest")
    store_forest(spark, folder, target)
    return score_with_stored_forest(spark, folder, target)


def rf_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each input of the churn forest contributes to its splits, by name."""
    target = new_work_dir(spark, "stored_forest")
    store_forest(spark, folder, target)
    forest = RandomForestClassificationModel.load(f"{target}/forest")
    vocab = spark.read.parquet(f"{target}/vocabulary").first()["names"]
    inputs = [("feature_count", name) for name in vocab] + [("summary", name) for name in RF_EXTRA]
    rows = [(*named, float(part)) for named, part in zip(inputs, forest.featureImportances.toArray())]
    return spark.createDataFrame(rows, "kind string, input string, importance double")
