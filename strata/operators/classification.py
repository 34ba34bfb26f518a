"""Binary classifiers kept as coefficient tables, and confusion matrices.

``ScaledLogistic`` standardises with training-row moments, picks the inverse L2
strength C by cross-validated accuracy and fits every (fold, C) model together
by distributed Newton steps (see ``strata.operators.glm``).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_CS = [float(c) for c in np.logspace(-4, 4, 10)]


def confusion_counts(df: DataFrame, actual: str, predicted: str, classes: list[int]) -> DataFrame:
    """Counts for every (actual, predicted) pair of ``classes``, zeros included, and row shares."""
    spark = df.sparkSession
    pairs = spark.createDataFrame([(a, p) for a in classes for p in classes],
                                  "actual int, predicted int")
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"),
                        F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    out = pairs.join(counts, ["actual", "predicted"], "left").fillna(0, ["count"])
    per_actual = Window.partitionBy("actual")
    total = F.sum("count").over(per_actual)
    return out.select("actual", "predicted", F.col("count").cast("bigint"),
                      F.when(total > 0, F.col("count") / total).otherwise(0.0).alias("share_of_actual"))


Metric = Callable[[np.ndarray, np.ndarray, np.ndarray], float]


def accuracy(true: np.ndarray, predicted: np.ndarray, count: np.ndarray) -> float:
    """Share of rows predicted correctly."""
    return float(count[true == predicted].sum() / count.sum())


def precision(true: np.ndarray, predicted: np.ndarray, count: np.ndarray) -> float:
    """Share of rows predicted 1 that are 1; 0 without such rows."""
    claimed = count[predicted == 1].sum()
    return float(count[(predicted == 1) & (true == 1)].sum() / claimed) if claimed else 0.0


def recall(true: np.ndarray, predicted: np.ndarray, count: np.ndarray) -> float:
    """Share of rows that are 1 predicted so; 0 without such rows."""
    return precision(predicted, true, count)


def f1(true: np.ndarray, predicted: np.ndarray, count: np.ndarray) -> float:
    """Harmonic mean of precision and recall; 0 when both are."""
    p, r = precision(true, predicted, count), recall(true, predicted, count)
    return 2 * p * r / (p + r) if p + r else 0.0


def scores_by_fold(predictions: DataFrame, fold: str, true: str, predicted: str, metrics: dict[str, Metric]) -> DataFrame:
    """Any metrics of held-out predictions: metric, fold, score and the metric's mean over the folds.

    A metric gets the distinct pairs of true and predicted labels and how many rows
    have each, as scikit-learn's metrics take them with ``sample_weight``. Spark counts
    the pairs, so what reaches the driver grows with the classes, not with the rows.
    """
    counted = predictions.groupBy(F.col(fold).alias("fold"), F.col(true).alias("t"), F.col(predicted).alias("p")).count()
    folds: dict[int, list[tuple]] = {}
    for row in counted.orderBy("fold", "t", "p").collect():
        folds.setdefault(row["fold"], []).append((row["t"], row["p"], row["count"]))
    rows = []
    for name, metric in metrics.items():
        scores = {k: float(metric(*map(np.array, zip(*pairs)))) for k, pairs in folds.items()}
        rows += [(name, k, score, sum(scores.values()) / len(scores)) for k, score in scores.items()]
    return predictions.sparkSession.createDataFrame(rows, "metric string, fold int, score double, mean_score double")


class ScaledLogistic:
    """A binary L2 logistic model on standardised features, kept as a coefficient table."""

    def __init__(self, names, scale_cols, means, sds, weights, c):
        self.names, self.scale_cols = list(names), list(scale_cols)
        self.means, self.sds = means, sds
        self.weights, self.c = np.asarray(weights, dtype=float), float(c)

    @staticmethod
    def fit_cv(train: DataFrame, scale_cols: list[str], pass_cols: list[str], label: str,
               fold_col: str, folds: int = 5, cs: list[float] = DEFAULT_CS) -> "ScaledLogistic":
        from strata.operators.glm import (apply_standardize, choose_c_by_cv, logistic_newton,
                                          standardize_exprs)
        means, sds = standardize_exprs(train, scale_cols)
        scaled = apply_standardize(train, means, sds).persist()
        names = [*scale_cols, *pass_cols]
        fit = logistic_newton(scaled, names, label, cs, fold_col=fold_col, folds=folds)
        best_c, w = choose_c_by_cv(fit, cs, folds)
        scaled.unpersist()
        return ScaledLogistic(names, scale_cols, means, sds, w, best_c)

    def probability(self) -> F.Column:
        z = F.lit(float(self.weights[-1]))
        for name, w in zip(self.names, self.weights[:-1]):
            x = F.col(name)
            if name in self.means:
                x = (x - F.lit(self.means[name])) / F.lit(self.sds[name] or 1.0)
            z = z + x * F.lit(float(w))
        return 1.0 / (1.0 + F.exp(-z))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [(n, float(w)) for n, w in zip(self.names, self.weights[:-1])]
        df = spark.createDataFrame(rows, "feature string, coefficient double")
        return df.select(
            "feature", "coefficient",
            F.rank().over(Window.orderBy(F.col("coefficient").desc())).alias("rank_by_value"),
            F.rank().over(Window.orderBy(F.abs("coefficient").desc())).alias("rank_by_magnitude"))

    def table(self, spark: SparkSession) -> DataFrame:
        """Everything needed to score: feature, scaling mean and sd, coefficient, and C."""
        rows = [(n, self.means.get(n), self.sds.get(n), float(w), self.c)
                for n, w in zip(self.names, self.weights[:-1])]
        rows.append(("__intercept__", None, None, float(self.weights[-1]), self.c))
        return spark.createDataFrame(rows, "feature string, mean double, sd double, "
                                           "coefficient double, c double")

    @staticmethod
    def from_table(df: DataFrame) -> "ScaledLogistic":
        rows = df.collect()
        body = [r for r in rows if r["feature"] != "__intercept__"]
        icpt = [r for r in rows if r["feature"] == "__intercept__"][0]
        means = {r["feature"]: r["mean"] for r in body if r["mean"] is not None}
        sds = {r["feature"]: r["sd"] for r in body if r["mean"] is not None}
        weights = [r["coefficient"] for r in body] + [icpt["coefficient"]]
        return ScaledLogistic([r["feature"] for r in body], list(means), means, sds, weights, icpt["c"])
