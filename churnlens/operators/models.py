"""``pyspark.ml`` churn models over dense feature arrays.

* random forest (``RandomForestClassifier``);
* multinomial logistic regression with an L2 penalty stated as the inverse
  strength ``C`` on the summed log-loss (Spark's ``regParam`` is per row,
  so ``regParam = 1 / (n C)``), unscaled inputs, turned to their principal
  directions while fitting;
* RBF-kernel support vector classifier approximated by random Fourier
  features (Rahimi and Recht, 2007) and a linear SVM with the same
  soft-margin penalty, plus Platt scaling for ``p_churn``.

Inputs are ``array<double>`` columns turned into ML vectors; predictions
come back as plain double columns.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import (LinearSVC, LogisticRegression, LogisticRegressionModel, NaiveBayes, NaiveBayesModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import PCA, PCAModel, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Inputs that are turned to their principal directions at most; the matrix for it grows with their square.
TURNED_INPUTS = 1_000


def as_vectors(df: DataFrame, features: str = "x", out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def _p1(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def fit_forest(train: DataFrame, num_trees: int = 100, max_depth: int = 3, seed: int = 0,
               label: str = "label") -> RandomForestClassificationModel:
    """Random forest of ``num_trees`` trees of depth at most ``max_depth``."""
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees,
                                maxDepth=max_depth, seed=seed)
    return rf.fit(as_vectors(train))


def score(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus prediction and p_churn (probability of class 1)."""
    out = model.transform(as_vectors(rows))
    return out.select(*keep, F.col("prediction").cast("double").alias("prediction"),
                      _p1().alias("p_churn"))


def fit_naive_bayes(train: DataFrame, label: str = "label") -> NaiveBayesModel:
    """Gaussian naive Bayes; each variance is raised by a billionth of the largest one."""
    return NaiveBayes(featuresCol="features", labelCol=label, modelType="gaussian").fit(as_vectors(train))


class TurnedLogistic:
    """A logistic regression on turned inputs, with the weights it has on the inputs as they are."""

    def __init__(self, turn: PCAModel, kept: VectorSlicer, model: LogisticRegressionModel):
        self.turn, self.kept, self.model = turn, kept, model

    @property
    def interceptVector(self) -> DenseVector:
        return self.model.interceptVector

    @property
    def coefficientMatrix(self) -> DenseMatrix:
        weights = self.model.coefficientMatrix.toArray() @ self.turn.pc.toArray()[:, self.kept.getIndices()].T
        return DenseMatrix(*weights.shape, weights.ravel(order="F"))

    def transform(self, df: DataFrame) -> DataFrame:
        turned = self.turn.transform(df.withColumnRenamed("features", "inputs"))
        return self.model.transform(self.kept.transform(turned)).drop("features", "turned").withColumnRenamed("inputs", "features")


def _principal_directions(train: DataFrame) -> tuple[PCAModel, VectorSlicer]:
    """Turns ``inputs`` to their principal directions, and keeps as ``features`` those in which the rows differ."""
    rows = as_vectors(train, out="inputs")
    turn = PCA(k=len(train.select("x").first()[0]), inputCol="inputs", outputCol="turned").fit(rows)
    spread = turn.transform(rows).select(Summarizer.std(F.col("turned"))).first()[0].toArray()
    kept = np.flatnonzero(spread > 1e-10 * np.linalg.norm(spread))
    return turn, VectorSlicer(inputCol="turned", outputCol="features", indices=kept.tolist())


def fit_logistic(train: DataFrame, C: float = 1.0, label: str = "label",
                 max_iter: int = 1000, tol: float = 1e-8) -> LogisticRegressionModel | TurnedLogistic:
    """Multinomial logistic regression minimising ``||w||^2 / 2 + C * sum(log-loss)``.

    Counts of features rise and fall together, which takes the optimiser hundreds of passes over
    the rows.  Along their principal directions they do not, and since turning the inputs leaves
    all lengths as they are, the minimum is the same.
    """
    n, width = train.select(F.count("*"), F.max(F.size("x"))).first()
    lr = LogisticRegression(featuresCol="features", labelCol=label, family="multinomial",
                            regParam=1.0 / (n * C), elasticNetParam=0.0, standardization=False,
                            maxIter=max_iter, tol=tol)
    if n > 1 and width <= TURNED_INPUTS:
        turn, kept = _principal_directions(train)
        if kept.getIndices():
            return TurnedLogistic(turn, kept, lr.fit(kept.transform(turn.transform(as_vectors(train, out="inputs")))))
    return lr.fit(as_vectors(train))


class FourierFeatures:
    """Random Fourier features z(x) = sqrt(2/D) cos(W x + b) for the kernel exp(-gamma |x-y|^2).

    The map is applied per Arrow batch with numpy inside ``mapInPandas``;
    W (d x D) is small model state shipped with the task closure.
    """

    def __init__(self, dim: int, gamma: float, n_components: int = 300, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim, n_components))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
        self.scale = math.sqrt(2.0 / n_components)

    def transform(self, df: DataFrame, features: str = "x", out: str = "z") -> DataFrame:
        w, b, scale = self.w, self.b, self.scale
        names = df.columns
        schema = df.select(*names, F.lit(None).cast("array<double>").alias(out)).schema

        def apply(batches):
            for pdf in batches:
                if len(pdf) == 0:
                    pdf[out] = pd.Series([], dtype=object)
                    yield pdf
                    continue
                x = np.stack(pdf[features].to_numpy()).astype(np.float64)
                z = scale * np.cos(x @ w + b)
                pdf[out] = list(z)
                yield pdf

        return df.mapInPandas(apply, schema)


class KernelSVM:
    """Approximate RBF support vector classifier with Platt-scaled probabilities."""

    def __init__(self, features_map: FourierFeatures, svm, platt):
        self.features_map, self.svm, self.platt = features_map, svm, platt

    def transform(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        z = self.features_map.transform(rows)
        margin = self.svm.transform(as_vectors(z, "z")).withColumn(
            "m", vector_to_array(F.col("rawPrediction"))[1])
        scored = self.platt.transform(margin.withColumn("mf", array_to_vector(F.array("m"))).drop(
            "features", "rawPrediction", "probability").withColumnRenamed("prediction", "svm_prediction")
            .withColumnRenamed("mf", "features"))
        return scored.select(*keep, F.col("svm_prediction").cast("double").alias("prediction"),
                             _p1().alias("p_churn"))


def fit_kernel_svm(train: DataFrame, C: float = 1.0, gamma: float | None = None,
                   n_components: int = 300, seed: int = 0, label: str = "label",
                   max_iter: int = 200) -> KernelSVM:
    """Soft-margin SVM (``||w||^2 / 2 + C * sum(hinge)``) on random Fourier features."""
    dim = len(train.select("x").first()[0])
    gamma = gamma if gamma is not None else 1.0 / dim
    fmap = FourierFeatures(dim, gamma, n_components, seed)
    z = as_vectors(fmap.transform(train), "z").cache()
    n = z.count()
    svm = LinearSVC(featuresCol="features", labelCol=label, regParam=1.0 / (n * C),
                    maxIter=max_iter, standardization=False).fit(z)
    margins = svm.transform(z).select(
        F.col(label), array_to_vector(F.array(vector_to_array(F.col("rawPrediction"))[1])).alias("features"))
    platt = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0).fit(margins)
    z.unpersist()
    return KernelSVM(fmap, svm, platt)
