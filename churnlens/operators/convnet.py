"""A small convolutional network that tells churn from usage images, trained on Spark.

The layers follow the axes of an image: filters over seven days of one feature, filters
over ten features of one day, the larger of each two neighbouring cells, a dense layer
and the churn probability.

One training step is one Spark job over a share of the training rows: every task adds up
the gradients of its rows, Spark adds up the tasks' sums, and the weights move once.  The
weights and the state of the optimiser are written after every epoch, and the next epoch
starts from what was written, so a stopped training goes on where it was.  Only sums as
long as the weight vector reach Spark's driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnlens.operators.images import IMAGE_HEIGHT, IMAGE_WIDTH

DAYS, FEATURES = 7, 10          # reach of the two kinds of filters
DAYS_BEFORE, FEATURES_BEFORE = 3, 4  # how much of it lies before the place that is written
LEARNING_RATE = 0.01
#: Steps per epoch; each takes its share of the training rows.
STEPS = 5
#: Images in one matrix product.
CHUNK = 256
STATE = "epoch int, step bigint, weights array<double>, mean array<double>, spread array<double>"


@dataclass(frozen=True)
class ImageNetwork:
    """The network's layout; its weights are one flat vector."""

    day_filters: int = 4
    feature_filters: int = 2
    hidden: int = 32

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        flat = IMAGE_HEIGHT * (IMAGE_WIDTH // 2) * self.feature_filters
        return {"days": (DAYS, self.day_filters), "days_bias": (self.day_filters,),
                "features": (self.day_filters, FEATURES, self.feature_filters), "features_bias": (self.feature_filters,),
                "dense": (flat, self.hidden), "dense_bias": (self.hidden,), "out": (self.hidden,), "out_bias": ()}

    def unpack(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Views of a flat vector as the weights of each layer."""
        sizes = [int(np.prod(s)) for s in self.shapes.values()]
        parts = np.split(weights, np.cumsum(sizes)[:-1])
        return {name: part.reshape(shape) for (name, shape), part in zip(self.shapes.items(), parts)}

    def start(self, seed: int) -> np.ndarray:
        """Random weights whose spread keeps signals at one size from layer to layer; biases are 0."""
        rng = np.random.default_rng(seed)
        parts = []
        for name, shape in self.shapes.items():
            inputs = int(np.prod(shape[:-1])) if len(shape) > 1 else int(np.prod(shape))
            parts.append(np.zeros(shape) if name.endswith("bias") else rng.normal(0, np.sqrt(2 / inputs), shape))
        return np.concatenate([p.ravel() for p in parts])

    def _forward(self, w: dict[str, np.ndarray], images: np.ndarray) -> dict[str, np.ndarray]:
        """All signals of a chunk; the images lie along the last axis, so that each layer is one matrix product."""
        n = len(images)
        seen = {"images": np.ascontiguousarray(images.transpose(1, 2, 0)).reshape(IMAGE_HEIGHT, -1),
                "days_matrix": _spread(w["days"], IMAGE_HEIGHT, DAYS_BEFORE).reshape(IMAGE_HEIGHT, -1),
                "features_matrix": _spread(w["features"].swapaxes(0, 1), IMAGE_WIDTH, FEATURES_BEFORE)
                .transpose(2, 0, 1, 3).reshape(self.day_filters * IMAGE_WIDTH, -1)}
        days = (seen["days_matrix"].T @ seen["images"]).reshape(IMAGE_HEIGHT, self.day_filters, -1)
        days += w["days_bias"][:, None]
        seen["days"] = np.maximum(days, 0, out=days).reshape(IMAGE_HEIGHT, -1, n)
        features = (seen["features_matrix"].T @ seen["days"]).reshape(IMAGE_HEIGHT, IMAGE_WIDTH // 2, 2, self.feature_filters, n)
        features += w["features_bias"][:, None]
        seen["features"] = np.maximum(features, 0, out=features)
        seen["second"] = features[:, :, 1] > features[:, :, 0]
        seen["pooled"] = features.max(axis=2).reshape(-1, n)
        seen["dense"] = np.maximum(w["dense"].T @ seen["pooled"] + w["dense_bias"][:, None], 0)
        seen["p"] = 1 / (1 + np.exp(-np.clip(w["out"] @ seen["dense"] + w["out_bias"], -500, 500)))
        return seen

    def probability(self, weights: np.ndarray, images: np.ndarray) -> np.ndarray:
        """Churn probability of images (n, height, width)."""
        return self._forward(self.unpack(weights), images)["p"]

    def loss_and_gradient(self, weights: np.ndarray, images: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Summed log-loss of the rows, and its gradient by every weight."""
        w, g = self.unpack(weights), np.zeros_like(weights)
        grad = self.unpack(g)
        seen = self._forward(w, images)
        p = np.clip(seen["p"], 1e-12, 1 - 1e-12)
        loss = -float(np.where(labels == 1, np.log(p), np.log(1 - p)).sum())

        out = seen["p"] - labels
        grad["out"][:] = seen["dense"] @ out
        grad["out_bias"][...] = out.sum()
        dense = np.outer(w["out"], out) * (seen["dense"] > 0)
        grad["dense"][:] = seen["pooled"] @ dense.T
        grad["dense_bias"][:] = dense.sum(axis=1)
        pooled = (w["dense"] @ dense).reshape(seen["second"].shape)
        features = np.stack([pooled * ~seen["second"], pooled * seen["second"]], axis=2)
        features *= seen["features"] > 0
        grad["features_bias"][:] = features.sum(axis=(0, 1, 2, 4))
        features = features.reshape(IMAGE_HEIGHT, -1, len(images))
        by_place = (seen["days"] @ features.swapaxes(1, 2)).sum(axis=0)
        by_place = by_place.reshape(self.day_filters, IMAGE_WIDTH, IMAGE_WIDTH, self.feature_filters).transpose(1, 2, 0, 3)
        grad["features"][:] = _gathered(by_place, FEATURES, FEATURES_BEFORE).swapaxes(0, 1)
        days = seen["features_matrix"] @ features
        days *= seen["days"] > 0
        grad["days_bias"][:] = days.reshape(IMAGE_HEIGHT, self.day_filters, -1).sum(axis=(0, 2))
        by_place = seen["images"] @ days.reshape(IMAGE_HEIGHT * self.day_filters, -1).T
        grad["days"][:] = _gathered(by_place.reshape(IMAGE_HEIGHT, IMAGE_HEIGHT, -1), DAYS, DAYS_BEFORE)
        return loss, g


def _reach(size: int, length: int, before: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place read and place written, which of a filter's ``length`` weights joins them, and whether one does."""
    weight = np.arange(size)[:, None] - np.arange(size) + before
    return weight, (weight >= 0) & (weight < length)


def _spread(filters: np.ndarray, size: int, before: int) -> np.ndarray:
    """Filters (length, ...) that slide over ``size`` places, as weights (place read, place written, ...)."""
    weight, joined = _reach(size, len(filters), before)
    out = np.zeros((size, size, *filters.shape[1:]))
    out[joined] = filters[weight[joined]]
    return out


def _gathered(by_place: np.ndarray, length: int, before: int) -> np.ndarray:
    """The reverse of :func:`_spread` for gradients: sums over all places that share a weight."""
    weight, joined = _reach(len(by_place), length, before)
    out = np.zeros((length, *by_place.shape[2:]))
    np.add.at(out, weight[joined], by_place[joined])
    return out


def as_images(vectors: pd.Series) -> np.ndarray:
    """Flat intensities as images from -1 to 1; what lies beyond a whole day's use is cut to that."""
    flat = np.stack(vectors.to_numpy()).astype(np.float64)
    return np.clip(flat / 255, -1, 1).reshape(-1, IMAGE_HEIGHT, IMAGE_WIDTH)


def gradient_sum(rows: DataFrame, network: ImageNetwork, weights: np.ndarray) -> tuple[int, float, np.ndarray]:
    """Number of rows (vec, label), their summed loss and their summed gradient."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + len(weights))
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch[at:at + CHUNK]
                loss, gradient = network.loss_and_gradient(weights, as_images(part["vec"]), part["label"].to_numpy())
                total += np.concatenate([[len(part), loss], gradient])
        yield pd.DataFrame({"total": [total]})

    sums = rows.select("vec", "label").mapInPandas(add, "total array<double>")
    found = sums.groupBy(F.lit("all").alias("all")).agg(vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total")).first()
    total = np.array(found["total"]) if found else np.zeros(2 + len(weights))
    return int(total[0]), float(total[1]), total[2:]


def with_prediction(rows: DataFrame, network: ImageNetwork, weights: np.ndarray) -> DataFrame:
    """``rows`` with ``p_churn`` and ``prediction`` (1.0 above one half) instead of their ``vec``."""
    @F.pandas_udf("double")
    def churn(vectors: pd.Series) -> pd.Series:
        parts = [network.probability(weights, as_images(vectors[at:at + CHUNK])) for at in range(0, len(vectors), CHUNK)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return (rows.withColumn("p_churn", churn("vec")).drop("vec")
            .withColumn("prediction", (F.col("p_churn") > 0.5).cast("double")))


def load_weights(spark: SparkSession, target: str) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray] | None:
    """Epoch, steps so far, weights and optimiser state last written under ``target``; None before the first."""
    try:
        last = spark.read.schema(STATE).parquet(f"{target}/weights").orderBy(F.desc("epoch")).first()
    except AnalysisException:
        return None
    return last and (last.epoch, last.step, np.array(last.weights), np.array(last.mean), np.array(last.spread))


def train_epoch(spark: SparkSession, rows: DataFrame, network: ImageNetwork, target: str, seed: int = 0,
                steps: int = STEPS) -> tuple[int, float, np.ndarray]:
    """Go on with the training under ``target`` by one epoch; its number, mean loss and the new weights.

    ``rows`` holds vec, label and a number ``step`` below ``steps``, each a share of the
    rows.  A share without rows moves nothing.  The optimiser is Adam.
    """
    start = network.start(seed)
    epoch, step, weights, mean, spread = load_weights(spark, target) or (0, 0, start, np.zeros_like(start), np.zeros_like(start))
    n_rows, losses = 0, 0.0
    for share in range(steps):
        n, loss, gradient = gradient_sum(rows.where(F.col("step") == share), network, weights)
        if n:
            n_rows, losses, step = n_rows + n, losses + loss, step + 1
            mean = 0.9 * mean + 0.1 * gradient / n
            spread = 0.999 * spread + 0.001 * (gradient / n) ** 2
            weights = weights - LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    epoch += 1
    state = (epoch, step, weights.tolist(), mean.tolist(), spread.tolist())
    spark.createDataFrame([state], STATE).coalesce(1).write.mode("append").parquet(f"{target}/weights")
    return epoch, losses / max(n_rows, 1), weights
