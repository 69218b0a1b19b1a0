"""Image-network jobs: ordered split, bootstrap mini-batches, training and scoring.

The network convolves the 30 x 10 usage images (see ``operators/convnet.py``).  It
learns from the first 80 % of image users in id order and is checked on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnlens.operators import convnet as net
from churnlens.operators import evaluation as ev
from churnlens.operators import sampling
from churnlens.plans import images
from churnlens.session import ensure_checkpoint_dir, new_work_dir

TRAIN_SHARE = 0.8
NETWORK = net.ImageNetwork()
EPOCHS = 20
BATCH_EPOCHS = 5
EPSILON = 1e-7
BATCH_SIZE = 100
N_BATCHES = 100


def _store(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return images.image_store(spark, folder)


def ordered_split(spark: SparkSession, folder: str, store: DataFrame | None = None) -> DataFrame:
    """(id, pos, part): first 80 % of stored image ids in ascending order are 'train'."""
    store = store if store is not None else _store(spark, folder)
    return sampling.ordered_split(store.select("id"), TRAIN_SHARE).select("id", "pos", "part")


def bootstrap_draws(spark: SparkSession, folder: str, n_batches: int = N_BATCHES,
                    batch_size: int = BATCH_SIZE, seed: int = 0, part: str = "train",
                    split: DataFrame | None = None) -> DataFrame:
    """(batch_no, pos, id): ids drawn uniformly with replacement from one part of the split."""
    split = split if split is not None else ordered_split(spark, folder)
    pool = split.where(F.col("part") == part)
    first = pool.agg(F.min("pos")).first()[0]
    pool = pool.select("id", (F.col("pos") - F.lit(first or 0)).alias("idx"))
    return sampling.bootstrap_draws(pool, n_batches, batch_size, seed)


def minibatches(spark: SparkSession, folder: str, n_batches: int = N_BATCHES,
                batch_size: int = BATCH_SIZE, seed: int = 0) -> DataFrame:
    """(batch_no, pos, id, vec array<float>, label): drawn images with their churn labels."""
    store = _store(spark, folder)
    split = ordered_split(spark, folder, store)
    draws = bootstrap_draws(spark, folder, n_batches, batch_size, seed, "train", split)
    labels = images.image_labels(spark, folder)
    return (draws.join(store, "id").join(labels, "id")
            .select("batch_no", "pos", "id", F.col("vec").cast("array<float>").alias("vec"),
                    F.col("churned").cast("int").alias("label")))


def _labelled_part(spark: SparkSession, folder: str, store: DataFrame, part: str) -> DataFrame:
    """(id, vec, label) of one part of the ordered split."""
    split = ordered_split(spark, folder, store)
    labels = images.image_labels(spark, folder).select("id", F.col("churned").cast("int").alias("label"))
    return split.where(F.col("part") == part).select("id").join(store, "id").join(labels, "id").select("id", "vec", "label")


def _train(spark: SparkSession, rows: DataFrame, valid: DataFrame, epochs: int, target: str, seed: int = 0) -> DataFrame:
    """Train up to epoch ``epochs``, and count after each how the validation users are predicted.

    ``rows`` holds vec, label and step.  Weights and counts are written under ``target``; a
    run that finds some there goes on after the last finished epoch.
    """
    shares = new_work_dir(spark, "training_rows")
    # Images take so few bytes that Spark would leave each share to one task.
    tasks = spark.sparkContext.defaultParallelism
    rows.repartition(tasks).write.partitionBy("step").parquet(shares)
    rows = spark.read.schema(rows.schema).parquet(shares)
    valid = valid.repartition(tasks).checkpoint()
    done = net.load_weights(spark, target)
    if done and done[0] not in _counted_epochs(spark, target):  # stopped between the two writes
        _count_predictions(spark, valid, done[2], done[0], None, target)
    for _ in range(done[0] if done else 0, epochs):
        epoch, loss, weights = net.train_epoch(spark, rows, NETWORK, target, seed)
        _count_predictions(spark, valid, weights, epoch, loss, target)
    return spark.read.parquet(f"{target}/history").where(F.col("epoch") <= epochs)


def _counted_epochs(spark: SparkSession, target: str) -> set[int]:
    try:
        return {r.epoch for r in spark.read.parquet(f"{target}/history").select("epoch").collect()}
    except AnalysisException:
        return set()


def _count_predictions(spark: SparkSession, valid: DataFrame, weights, epoch: int, loss: float | None, target: str) -> None:
    churned, found = F.col("label") == 1, F.col("prediction") == 1
    counts = net.with_prediction(valid, NETWORK, weights).agg(
        F.count("*").alias("n_valid"), F.count_if(churned).alias("n_churned"), F.count_if(found & churned).alias("tp"),
        F.count_if(found & ~churned).alias("fp"))
    (counts.select(F.lit(epoch).alias("epoch"), F.lit(loss).cast("double").alias("loss"), "*")
     .write.mode("append").parquet(f"{target}/history"))


def _measures(history: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F-measure from each epoch's counts."""
    tp, fp, n, churned = (F.col(c) for c in ("tp", "fp", "n_valid", "n_churned"))
    p, r = tp / (tp + fp + EPSILON), tp / (churned + EPSILON)
    return (history.withColumns({"accuracy": F.coalesce(F.try_divide(n - churned - fp + tp, n), F.lit(0.0)),
                                 "precision": p, "recall": r})
            .withColumn("fmeasure", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + EPSILON)))


def image_net_validation(spark: SparkSession, folder: str, epochs: int = EPOCHS, target: str | None = None,
                         seed: int = 0) -> DataFrame:
    """Train the image network on all training users, and measure it on all validation users after every epoch.

    The trained network is kept under ``target``.
    """
    target = target or new_work_dir(spark, "image_net_validation")
    store = _store(spark, folder)
    share = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(net.STEPS)).cast("int")
    rows = _labelled_part(spark, folder, store, "train").withColumn("step", share)
    history = _train(spark, rows, _labelled_part(spark, folder, store, "validation"), epochs, target, seed)
    return _measures(history).select("epoch", "n_valid", "n_churned", "tp", "fp", "accuracy", "precision", "recall", "fmeasure")


def image_net_train(spark: SparkSession, folder: str, target: str | None = None, epochs: int = BATCH_EPOCHS) -> DataFrame:
    """Train the image network on mini-batches drawn with replacement and save it.

    One row per epoch: the training loss, the measures on the validation users, and the
    folder that holds the network.
    """
    target = target or new_work_dir(spark, "image_net")
    rows = minibatches(spark, folder).select("vec", "label", (F.col("batch_no") % net.STEPS).alias("step"))
    valid = _labelled_part(spark, folder, _store(spark, folder), "validation")
    history = _measures(_train(spark, rows, valid, epochs, target))
    return history.select("epoch", "loss", "accuracy", "precision", "recall", "fmeasure", F.lit(target).alias("model_path"))


def image_net_predict(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score the validation users with the saved network; one row of precision, recall, F1."""
    if model_path is None:
        model_path = image_net_train(spark, folder).first()["model_path"]
    weights = net.load_weights(spark, model_path)[2]
    valid = _labelled_part(spark, folder, _store(spark, folder), "validation")
    return ev.churn_report(net.with_prediction(valid, NETWORK, weights))
