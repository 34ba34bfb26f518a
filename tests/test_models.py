"""Statistics, metrics and models of the caller's choice, and least squares, against NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators.classification import scores_by_fold
from strata.operators.resampling import bootstrap_statistics, weighted_quantile
from strata.plans import  survey


def test_weighted_quantile_equals_numpy():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 50):
        values, counts = np.sort(rng.normal(size=size)), rng.integers(1, 5, size)
        for q in (0, 0.1, 0.5, 0.9, 1):
            assert math.isclose(weighted_quantile(q)(values, counts), np.quantile(np.repeat(values, counts), q), abs_tol=1e-12)


def test_bootstrap_takes_any_statistic(spark):
    rng = np.random.default_rng(0)
    groups = {"a": rng.integers(0, 400, 900) / 4.0, "b": np.full(5, 2.0), None: np.array([1.0, 3.0])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("a", None), ("a", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")

    def trimmed_mean(values, counts):
        return np.sort(np.repeat(values, counts))[len(np.repeat(values, counts)) // 10:].mean()

    found = {r["g"]: r for r in bootstrap_statistics(df, "x", "g", {"trimmed": trimmed_mean}, 2000, 5).collect()}
    again = {r["g"]: r for r in bootstrap_statistics(df.repartition(7), "x", "g", {"trimmed": trimmed_mean}, 2000, 5).collect()}
    assert found == again and set(found) == set(groups)
    for g, vs in groups.items():
        assert found[g]["n"] == len(vs) and math.isclose(found[g]["estimate"], np.sort(vs)[len(vs) // 10:].mean())
        assert found[g]["ci_low"] <= found[g]["estimate"] <= found[g]["ci_high"]
    plain = [np.sort(rng.choice(groups["a"], 900))[90:].mean() for _ in range(2000)]
    spread = np.std(plain)
    assert abs(found["a"]["ci_low"] - np.quantile(plain, 0.025)) < spread / 3
    assert abs(found["a"]["ci_high"] - np.quantile(plain, 0.975)) < spread / 3
    assert bootstrap_statistics(df.where("x > 999"), "x", "g", {"trimmed": trimmed_mean}, 10, 5).count() == 0


def test_metrics_get_weighted_pairs(spark):
    pairs = [(1, 0, 0), (1, 1, 0), (1, 1, 1), (2, 1, 1), (2, 1, 1), (2, 0, 1)]
    df = spark.createDataFrame(pairs, "fold int, y int, p int")

    def errors(true, predicted, count):
        return count[true != predicted].sum()

    rows = {(r["metric"], r["fold"]): (r["score"], r["mean_score"]) for r in scores_by_fold(df, "fold", "y", "p", {"errors": errors}).collect()}
    assert rows == {("errors", 1): (1.0, 1.0), ("errors", 2): (1.0, 1.0)}


def test_survey_correlation_matrix(spark, odd):
    rows = survey.survey_correlation_matrix(spark, odd).collect()
    table = spark.read.parquet(f"{odd}/survey.parquet").toPandas().query("TOTHSQFT > 0").drop(columns="DOEID").select_dtypes("number")
    assert len(rows) == len(table.columns) ** 2
    want = table.corr()
    for r in rows:
        expected = want.loc[r["column_a"], r["column_b"]]
        assert (r["r"] is None) == bool(np.isnan(expected)) and (r["r"] is None or math.isclose(r["r"], expected, abs_tol=1e-9))


@pytest.fixture(scope="module")
def design(spark, sf001):
    d, x_cols = survey._design(spark, sf001)
    pdf = d.toPandas().sort_values("DOEID")
    train = pdf[pdf["split"] == "train"]
    return x_cols, train[x_cols].to_numpy(float), train["y"].to_numpy(float)


def test_least_squares_of_dependent_survey_features(spark, sf001, design):
    x_cols, x, y = design
    best, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-9)
    free = len(y) - rank
    s2 = ((y - x @ best) ** 2).sum() / free
    se = np.sqrt(s2 * np.diag(np.linalg.pinv(x, rcond=1e-9) @ np.linalg.pinv(x, rcond=1e-9).T))
    rows = {r["term"]: r for r in survey.survey_ols(spark, sf001).collect()}
    assert rank < len(x_cols) == len(rows)
    for name, b, e in zip(x_cols, best, se):
        assert math.isclose(rows[name]["estimate"], b, rel_tol=1e-6, abs_tol=1e-4)
        assert math.isclose(rows[name]["std_error"], e, rel_tol=1e-6, abs_tol=1e-4)
        assert 0 <= rows[name]["p_value"] <= 1


def test_refit_without_large_residuals(spark, sf001, design):
    x_cols, x, y = design
    inverse = np.linalg.pinv(x, rcond=1e-9)
    best, leverage = inverse @ y, np.einsum("ij,ji->i", x, inverse)
    rest = y - x @ best
    s = np.sqrt((rest ** 2).sum() / (len(y) - np.linalg.matrix_rank(x, tol=1e-6)))
    exact = leverage > 1 - 1e-9
    kept = exact | (np.abs(rest) <= 3 * s * np.sqrt(np.where(exact, 1, 1 - leverage)))
    after = np.linalg.pinv(x[kept], rcond=1e-9) @ y[kept]
    rows = {r["term"]: r for r in survey.survey_trim_refit(spark, sf001).collect()}
    assert {r["n_removed"] for r in rows.values()} == {int((~kept).sum())} != {0}
    for name, b, a in zip(x_cols, best, after):
        assert math.isclose(rows[name]["estimate_before"], b, rel_tol=1e-6, abs_tol=1e-4)
        assert math.isclose(rows[name]["estimate_after"], a, rel_tol=1e-6, abs_tol=1e-4)


def test_codes_pair_with_labels_before_ranges_go(spark):
    book = spark.createDataFrame([("HHAGE", "18 - 110\r\n-9\n7", "Age\nDon't know")], "variable string, response_values string, response_labels string")
    for c in ("type", "variable_description", "feature", "include", "data_type"):
        book = book.withColumn(c, F.lit("X"))
    row = survey.parsed_codebook(book).first()
    assert (row["codes"], row["labels"]) == (["-9", "7"], ["Don't know", None])
