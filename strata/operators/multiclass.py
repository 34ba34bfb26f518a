"""Multiclass classifiers on a (key, split, label, features) table.

Each classifier returns the scored rows with ``probabilities`` (array<double>,
one entry per class in label order, summing to 1) and ``predicted`` (the first
index of the largest probability).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.glm import few_partitions, multinomial_newton, squared_hinge_newton


def argmax_index(probs: Column) -> Column:
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def standardize_features(df: DataFrame, fit_rows: DataFrame, width: int) -> DataFrame:
    """Scale the ``features`` array by the fit rows' means and population sds."""
    cols = [F.col("features")[i] for i in range(width)]
    row = fit_rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = F.array(*[F.lit(float(row[f"m{i}"])) for i in range(width)])
    sds = F.array(*[F.lit(float(row[f"s{i}"] or 1.0)) for i in range(width)])
    scaled = F.zip_with(F.zip_with("features", means, lambda x, m: x - m), sds, lambda x, s: x / s)
    return df.withColumn("features", scaled)


def _finish(scored: DataFrame, probs: Column) -> DataFrame:
    out = scored.withColumn("probabilities", probs)
    return out.withColumn("predicted", argmax_index(F.col("probabilities")))


def _per_row(use: Callable[[np.ndarray], np.ndarray]):
    """A column function from ``features`` arrays to the rows of ``use(matrix)``."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(x: pd.Series) -> pd.Series:
        return pd.Series(list(use(np.vstack(x.to_numpy()))) if len(x) else [], dtype=object)

    return run


def multinomial_logistic(df: DataFrame, train: Column, c: float = 1.0) -> DataFrame:
    """Multinomial L2 logistic regression (inverse strength C, unpenalised intercepts).

    A class without training rows has probability 0.
    """
    data = few_partitions(df).persist()
    rows = {r["label"]: r["fit"] for r in data.groupBy("label").agg(F.count_if(train).alias("fit")).collect()}
    present = sorted(label for label, fit in rows.items() if fit)
    if not present:
        raise ValueError("there are no training rows")
    width = data.select(F.size("features")).first()[0]
    weights = multinomial_newton(data.where(train), "features", "label", present, width, c)
    classes = max(rows) + 1

    def probabilities(x: np.ndarray) -> np.ndarray:
        score = x @ weights[:, :-1].T + weights[:, -1]
        share = np.exp(score - score.max(1, keepdims=True))
        out = np.zeros((len(x), classes))
        out[:, present] = share / share.sum(1, keepdims=True)
        return out

    return _finish(data, _per_row(probabilities)("features"))


def random_fourier_features(width: int, gamma: float, dims: int = 300, seed: int = 13) -> Callable[[np.ndarray], np.ndarray]:
    """Maps rows x to sqrt(2/D) cos(W x + b), whose inner products approximate exp(-gamma |u - v|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(width, dims))
    b = rng.uniform(0.0, 2 * np.pi, size=dims)
    scale = np.sqrt(2.0 / dims)
    return lambda x: scale * np.cos(x @ w + b)


def kernel_svm(df: DataFrame, train: Column, classes: int, width: int, c: float = 1.0,
               dims: int = 300, seed: int = 13) -> DataFrame:
    """RBF-kernel SVM by random Fourier features, one-vs-rest squared-hinge models fitted
    together by Newton steps, and margins calibrated to probabilities by a multinomial
    logistic model."""
    data = few_partitions(df).persist()
    var = data.where(train).select(F.explode("features").alias("v")).agg(F.var_pop("v")).first()[0]
    mapped = random_fourier_features(width, 1.0 / (width * (var or 1.0)), dims, seed)
    w = squared_hinge_newton(data.where(train), None, "label", list(range(classes)), c=c, array_col="features", mapped=mapped)
    margins = _per_row(lambda x: mapped(x) @ w[:, :-1].T + w[:, -1])
    return multinomial_logistic(data.withColumn("features", margins("features")), train, c=1.0)


def neural_classifier(df: DataFrame, train: Column, valid: Column, classes: int, width: int,
                      hidden: tuple[int, ...] = (64, 32), epochs: int = 50, seed: int = 21):
    """Softmax network trained one optimiser pass per epoch; keeps the epoch with the best
    validation accuracy. Returns (scored rows, best epoch, fitted model)."""
    data = few_partitions(df.withColumn("_vec", array_to_vector("features"))).persist()
    fit_rows = data.where(train)
    layers = [width, *hidden, classes]
    best = (-1.0, 0, None)
    weights = None
    for epoch in range(1, epochs + 1):
        mlp = MultilayerPerceptronClassifier(featuresCol="_vec", labelCol="label", layers=layers,
                                             maxIter=1, blockSize=64, seed=seed, solver="l-bfgs")
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(fit_rows)
        weights = model.weights
        acc = (model.transform(data.where(valid))
               .select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]) or 0.0
        if acc > best[0]:
            best = (acc, epoch, model)
    model = best[2]
    scored = model.transform(data)
    out = _finish(scored, vector_to_array("probability")).drop("_vec", "rawPrediction", "probability",
                                                               "prediction")
    return out, best[1], model


def mlp_out_of_fold(df: DataFrame, train: Column, classes: int, width: int, epochs: int,
                    folds: int = 5, hidden: tuple[int, ...] = (64, 32), seed: int = 21) -> DataFrame:
    """Out-of-fold class probabilities for the training rows (key ``track_id``)."""
    from strata.functions.hashing import uniform
    data = few_partitions(df.where(train).withColumn("_fold", F.floor(uniform(seed, F.col("track_id")) * folds))
                          .withColumn("_vec", array_to_vector("features"))).persist()
    parts = []
    for k in range(folds):
        mlp = MultilayerPerceptronClassifier(featuresCol="_vec", labelCol="label",
                                             layers=[width, *hidden, classes], maxIter=epochs,
                                             blockSize=64, seed=seed)
        model = mlp.fit(data.where(F.col("_fold") != k))
        parts.append(model.transform(data.where(F.col("_fold") == k)).select(
            "track_id", vector_to_array("probability").alias("nn_probs")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
