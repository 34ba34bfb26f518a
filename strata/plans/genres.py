"""Genre classifiers on the audio-feature modelling set, their ensembles and evaluation.

Each model's scored rows are committed under a fingerprint of the inputs, so
the ensembles and reports reuse fitted base models instead of refitting them.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.classification import confusion_counts
from strata.operators.multiclass import (argmax_index, kernel_svm, mlp_out_of_fold, multinomial_logistic,
                                         neural_classifier, standardize_features)
from strata.plans.music import modelling_set
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import job_dir

WIDTH = 34
OUT = ["track_id", "split", "label", "predicted", "probabilities"]
FIT_SPLITS = ("training", "validation")


def _fit() -> F.Column:
    return F.col("split").isin(*FIT_SPLITS)


def _key(spark: SparkSession, data_dir: str, model: str) -> str:
    return sinks.fingerprint(*(read_table(spark, data_dir, t) for t in ("tracks", "track_features", "genres")),
                             job="genre_models", model=model)


def _cached(spark: SparkSession, data_dir: str, model: str, build) -> DataFrame:
    key = _key(spark, data_dir, model)
    root = job_dir(spark, "genre_models", model)
    if not sinks.committed_path(spark, root, key):
        sinks.publish(build(), root, key)
    return sinks.read_committed(spark, root, key)


def _data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling set, joined once for all models and reports."""
    def build():
        return modelling_set(*(read_table(spark, data_dir, t) for t in ("tracks", "track_features", "genres")))
    return _cached(spark, data_dir, "modelling_set", build)


def _classes(data: DataFrame) -> int:
    return data.select(F.max("label")).first()[0] + 1


def _scaled(spark: SparkSession, data_dir: str, fit: F.Column | None = None) -> DataFrame:
    data = _data(spark, data_dir)
    return standardize_features(data, data.where(_fit() if fit is None else fit), WIDTH)


def genre_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial L2 logistic genre classifier (C = 1) scoring every track."""
    def build():
        return multinomial_logistic(_scaled(spark, data_dir), _fit()).select(*OUT)
    return _cached(spark, data_dir, "logistic", build).select(*OUT)


def genre_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF-kernel support vector classifier with calibrated probabilities."""
    def build():
        data = _scaled(spark, data_dir)
        return kernel_svm(data, _fit(), _classes(data), WIDTH).select(*OUT)
    return _cached(spark, data_dir, "kernel_svm", build).select(*OUT)


def _neural(spark: SparkSession, data_dir: str):
    train = F.col("split") == "training"
    data = _scaled(spark, data_dir, train)
    classes = _classes(data)
    scored, epoch, model = neural_classifier(data, train, F.col("split") == "validation", classes, WIDTH)
    oof = mlp_out_of_fold(data, train, classes, WIDTH, epoch)
    return scored, oof, model


def genre_neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax network keeping the epoch with the best validation accuracy.

    The kept model and out-of-fold training probabilities (for stacking) are
    committed under the job folder.
    """
    key = _key(spark, data_dir, "neural")
    root = job_dir(spark, "genre_models", "neural")
    if not sinks.committed_path(spark, f"{root}/scores", key):
        scored, oof, model = _neural(spark, data_dir)
        sinks.publish_model(model, f"{root}/model", key, spark)
        sinks.publish(oof, f"{root}/oof", key)
        sinks.publish(scored.select(*OUT), f"{root}/scores", key)
    return sinks.read_committed(spark, f"{root}/scores", key).select(*OUT)


def _neural_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    genre_neural_classifier(spark, data_dir)
    key = _key(spark, data_dir, "neural")
    return sinks.read_committed(spark, f"{job_dir(spark, 'genre_models', 'neural')}/oof", key)


def soft_vote(parts: list[DataFrame]) -> DataFrame:
    """Equal-weight mean of the parts' class probabilities, joined on track."""
    base = parts[0].select("track_id", "split", "label", F.col("probabilities").alias("_p0"))
    for i, p in enumerate(parts[1:], start=1):
        # one row a track on both sides: a broadcast would take them through the driver
        base = base.join(p.select("track_id", F.col("probabilities").alias(f"_p{i}")).hint("merge"), "track_id")
    k = len(parts)
    mean = F.col("_p0")
    for i in range(1, k):
        mean = F.zip_with(mean, F.col(f"_p{i}"), lambda a, b: a + b)
    mean = F.transform(mean, lambda v: v / k)
    out = base.withColumn("probabilities", mean).withColumn("predicted", argmax_index(F.col("probabilities")))
    return out.select(*OUT)


def genre_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble: mean class probabilities of the logistic, kernel and neural models."""
    return soft_vote([genre_logistic(spark, data_dir), genre_kernel_svm(spark, data_dir), genre_neural_classifier(spark, data_dir)])


def _stacked_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled audio features plus the network's class probabilities (out-of-fold for
    training rows, the kept model's for the others)."""
    data = _scaled(spark, data_dir)
    oof = _neural_oof(spark, data_dir)
    held = genre_neural_classifier(spark, data_dir).where(F.col("split") != "training").select(
        "track_id", F.col("probabilities").alias("nn_probs"))
    probs = oof.unionByName(held)
    return data.join(probs.hint("merge"), "track_id").withColumn("features", F.concat("features", "nn_probs")).drop("nn_probs")


def genre_stacked_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft vote of logistic and kernel models fitted on audio features plus network probabilities.

    Only training tracks fit them, with out-of-fold probabilities: the validation
    tracks chose the network, so its probabilities are too good there.
    """
    def build():
        stacked = _stacked_input(spark, data_dir).persist()
        train, classes = F.col("split") == "training", _classes(stacked)
        return soft_vote([multinomial_logistic(stacked, train).select(*OUT),
                          kernel_svm(stacked, train, classes, WIDTH + classes).select(*OUT)])
    return _cached(spark, data_dir, "stacked_vote", build).select(*OUT)


def f1_table(scored: DataFrame, model: str, classes: int) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus a macro row (class NULL)."""
    s = scored.withColumn("_split", F.when(F.col("split") == "test", "test").otherwise("train"))
    per = s.groupBy("_split").agg(*[
        F.struct(F.count_if((F.col("label") == c) & (F.col("predicted") == c)).alias("tp"),
                 F.count_if(F.col("predicted") == c).alias("pp"),
                 F.count_if(F.col("label") == c).alias("ap")).alias(f"c{c}") for c in range(classes)],
        F.count(F.lit(1)).alias("_n"))
    rows = per.select("_split", "_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"c{c}.tp").alias("tp"), F.col(f"c{c}.pp").alias("pp"),
                 F.col(f"c{c}.ap").alias("ap")) for c in range(classes)])).alias("r"))
    prec = F.when(F.col("r.pp") > 0, F.col("r.tp") / F.col("r.pp")).otherwise(0.0)
    rec = F.when(F.col("r.ap") > 0, F.col("r.tp") / F.col("r.ap")).otherwise(0.0)
    rows = rows.select(F.col("_split").alias("split"), F.col("r.class").cast("int").alias("class"),
                       prec.alias("precision"), rec.alias("recall"), F.col("r.ap").alias("support"), "_n")
    rows = rows.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                        2 * F.col("precision") * F.col("recall")
                                        / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    macro = rows.groupBy("split").agg(F.avg("f1").alias("f1"), F.max("_n").alias("support"))
    macro = macro.select("split", F.lit(None).cast("int").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), "f1", "support")
    out = rows.select("split", "class", "precision", "recall", "f1", "support").unionByName(macro)
    return out.select(F.lit(model).alias("model"), "split", "class", "precision", "recall", "f1",
                      F.col("support").cast("bigint"))


def genre_vote_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and macro F1 of each genre model and ensemble, on training and test tracks."""
    classes = _classes(_data(spark, data_dir))
    models = {"logistic": genre_logistic, "kernel": genre_kernel_svm, "neural": genre_neural_classifier,
              "vote": genre_vote, "stacked": genre_stacked_vote}
    tables = [f1_table(model(spark, data_dir), name, classes) for name, model in models.items()]
    return functools.reduce(DataFrame.unionByName, tables)


def genre_vote_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the stacked vote on test tracks, counts and shares of each true genre."""
    classes = _classes(_data(spark, data_dir))
    test = genre_stacked_vote(spark, data_dir).where(F.col("split") == "test")
    return confusion_counts(test, "label", "predicted", list(range(classes)))
