import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators.glm import multinomial_newton
from strata.operators.multiclass import kernel_svm, multinomial_logistic, standardize_features
from strata.plans.music import modelling_set
from strata.sources.tables import read_table


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(8)
    centres = np.array([[0, 0, 0, 0], [4, 0, 4, 0], [0, 4, 0, 4]], dtype=float)
    rows = []
    for i in range(150):
        label = i % 3
        rows.append((i, "test" if i % 5 == 0 else "training", label, list(centres[label] + rng.normal(0, 1, 4))))
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["track_id", "split", "label", "features"]))
    return standardize_features(df, df.where(F.col("split") == "training"), 4)


def _check(scored, min_accuracy):
    rows = scored.collect()
    for r in rows:
        p = r["probabilities"]
        assert abs(sum(p) - 1) < 1e-9 and all(0 <= v <= 1 for v in p)
        assert r["predicted"] == int(np.argmax(p))
    test = [r for r in rows if r["split"] == "test"]
    assert np.mean([r["predicted"] == r["label"] for r in test]) >= min_accuracy


def test_multinomial_logistic(blobs):
    _check(multinomial_logistic(blobs, F.col("split") == "training"), 0.9)


def test_logistic_weights_are_optimal_after_few_passes(spark, blobs):
    train = blobs.where(F.col("split") == "training")
    spark.sparkContext.setJobGroup("few passes", "few passes")
    scored = {r["track_id"]: r["probabilities"] for r in multinomial_logistic(blobs, F.col("split") == "training").collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few passes")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs) < 60
    rows = train.collect()
    x, y = np.array([r["features"] for r in rows]), np.eye(3)[[r["label"] for r in rows]]
    w = multinomial_newton(train, "features", "label", [0, 1, 2], 4)
    error = np.array([scored[r["track_id"]] for r in rows]) - y
    assert np.allclose(error.T @ x + w[:, :-1], 0, atol=1e-6) and np.allclose(error.sum(0), 0, atol=1e-6)


def test_a_class_without_training_rows_keeps_its_place(blobs):
    for missing in (1, 2):
        train = (F.col("split") == "training") & (F.col("label") != missing)
        for r in multinomial_logistic(blobs, train).collect():
            assert len(r["probabilities"]) == 3 and r["probabilities"][missing] == 0 and abs(sum(r["probabilities"]) - 1) < 1e-9


def test_tracks_and_features_meet_without_a_broadcast(spark, tiny):
    data = modelling_set(*(read_table(spark, tiny, t) for t in ("tracks", "track_features", "genres")))
    plan = data._jdf.queryExecution().executedPlan().toString()
    assert any("SortMergeJoin [track_id" in line for line in plan.splitlines())


def test_kernel_svm(blobs):
    _check(kernel_svm(blobs, F.col("split") == "training", 3, 4, dims=100), 0.9)


def test_genre_models_and_ensembles(spark, tiny):
    from strata.plans import genres
    scored = {f: f(spark, tiny).collect() for f in (genres.genre_logistic, genres.genre_kernel_svm, genres.genre_neural_classifier,
                                                     genres.genre_vote, genres.genre_stacked_vote)}
    tracks = {r["track_id"]: r["label"] for r in scored[genres.genre_logistic]}
    for rows in scored.values():
        assert {r["track_id"]: r["label"] for r in rows} == tracks and len(rows) == len(tracks)
        assert all(abs(sum(r["probabilities"]) - 1) < 1e-6 and r["predicted"] == int(np.argmax(r["probabilities"])) for r in rows)
    parts = [{r["track_id"]: np.array(r["probabilities"]) for r in scored[f]} for f in list(scored)[:3]]
    for r in scored[genres.genre_vote]:
        assert np.allclose(r["probabilities"], np.mean([p[r["track_id"]] for p in parts], axis=0))
    test = [r for r in scored[genres.genre_stacked_vote] if r["split"] == "test"]
    matrix = genres.genre_vote_confusion(spark, tiny).collect()
    assert sum(r["count"] for r in matrix) == len(test)
    assert all(r["count"] == sum((t["label"], t["predicted"]) == (r["actual"], r["predicted"]) for t in test) for r in matrix)
    f1 = {(r["model"], r["split"], r["class"]): r["f1"] for r in genres.genre_vote_f1(spark, tiny).collect()}
    for c in set(tracks.values()):
        hits = sum(t["label"] == t["predicted"] == c for t in test)
        total = sum(t["label"] == c for t in test) + sum(t["predicted"] == c for t in test)
        if ("stacked", "test", c) in f1:
            assert abs(f1["stacked", "test", c] - (2 * hits / total if total else 0)) < 1e-12
