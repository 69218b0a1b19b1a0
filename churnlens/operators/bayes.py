"""Gaussian naive Bayes: fit as grouped aggregates, score as a column expression.

Fitting is one distributed aggregation per (class, input) of the mean and
population variance; the fitted parameters are 2 x d numbers, held on the
driver like any ``pyspark.ml`` model's coefficients.  Scoring is a pure
projection (no join, no shuffle): per row the log-likelihood of each class
is summed over the inputs with array functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of the largest input variance added to every variance for stability.
VAR_SMOOTHING = 1e-9


@dataclass
class GaussianNB:
    classes: list[float]
    log_priors: list[float]
    means: list[list[float]]
    variances: list[list[float]]   # already smoothed

    def _log_likelihood(self, x: Column, c: int) -> Column:
        params = F.arrays_zip(x.alias("x"), F.array(*[F.lit(m) for m in self.means[c]]).alias("m"),
                              F.array(*[F.lit(v) for v in self.variances[c]]).alias("v"))
        terms = F.transform(params, lambda p: -0.5 * F.log(2 * math.pi * p["v"])
                            - (p["x"] - p["m"]) * (p["x"] - p["m"]) / (2 * p["v"]))
        return F.lit(self.log_priors[c]) + F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)

    def transform(self, rows: DataFrame, features: str = "x") -> DataFrame:
        """Add ``prediction`` (class with the larger score, the first on ties) and ``p_churn``."""
        x = F.col(features)
        scored = rows.withColumns({f"_s{c}": self._log_likelihood(x, c) for c in range(len(self.classes))})
        if len(self.classes) == 1:
            only = self.classes[0]
            return scored.withColumns({"prediction": F.lit(only), "p_churn": F.lit(1.0 if only == 1 else 0.0)}).drop("_s0")
        s0, s1 = F.col("_s0"), F.col("_s1")
        pred = F.when(s1 > s0, F.lit(self.classes[1])).otherwise(F.lit(self.classes[0]))
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1))
        p_churn = p1 if self.classes[1] == 1.0 else F.lit(1.0) - p1
        return scored.withColumns({"prediction": pred, "p_churn": p_churn}).drop("_s0", "_s1")


def fit_gaussian_nb(train: DataFrame, features: str = "x", label: str = "label") -> GaussianNB:
    """Fit per-class priors, means and population variances of array ``features``."""
    long = train.select(F.col(label).cast("double").alias("c"),
                        F.posexplode(features).alias("j", "v"))
    per = (long.groupBy("c", "j").agg(F.avg("v").alias("m"), F.var_pop("v").alias("s"),
                                       F.count(F.lit(1)).alias("n"))).collect()
    overall = long.groupBy("j").agg(F.var_pop("v").alias("s")).agg(F.max("s")).first()[0] or 0.0
    eps = VAR_SMOOTHING * overall
    classes = sorted({r["c"] for r in per})
    d = 1 + max(r["j"] for r in per)
    counts = {c: 0 for c in classes}
    means = {c: [0.0] * d for c in classes}
    variances = {c: [0.0] * d for c in classes}
    for r in per:
        means[r["c"]][r["j"]] = r["m"]
        variances[r["c"]][r["j"]] = r["s"] + eps
        counts[r["c"]] = r["n"]
    total = sum(counts.values())
    return GaussianNB(classes=classes,
                      log_priors=[math.log(counts[c] / total) for c in classes],
                      means=[means[c] for c in classes],
                      variances=[variances[c] for c in classes])
