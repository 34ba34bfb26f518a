import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.ordering import exact_quantiles, global_positions


def test_global_positions_follow_the_order_whatever_the_partitioning(spark):
    rng = np.random.default_rng(0)
    vals = rng.integers(0, 50, 500).tolist()
    base = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, v double")
    for parts in (1, 3, 17):
        pos = global_positions(base.repartition(parts), [F.col("v"), F.col("id")], name="p")
        got = [r["id"] for r in pos.orderBy("p").collect()]
        expected = [i for _, i in sorted((v, i) for i, v in enumerate(vals))]
        assert got == expected
        assert sorted(r["p"] for r in pos.select("p").collect()) == list(range(1, 501))


def test_exact_quantiles_match_numpy_with_null_groups_and_values(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 10.0), ("b", 5.0), ("b", None),
            (None, 3.0), (None, 1.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "v", ["g"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for g in ("a", "b", None):
        values = [v for k, v in rows if k == g and v is not None]
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert abs(got[(g, p)] - np.percentile(values, p * 100)) < 1e-12
    assert not any(k == "c" for k, _ in got)


def test_quantiles_when_most_rows_share_a_value(spark):
    rng = np.random.default_rng(12)
    values = {"a": np.where(rng.random(5000) < 0.9, 2.5, rng.normal(size=5000)), None: rng.integers(0, 5, 700) / 2, "b": np.array([4.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None), ("c", None)], "g string, v double")
    probs = [0.0, 0.05, 0.5, 0.97, 1.0]
    found = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df.repartition(5), "v", ["g"], probs).collect()}
    assert found == {(g, p): pytest.approx(np.quantile(vs, p)) for g, vs in values.items() for p in probs}
    assert exact_quantiles(df.where("g = 'c'"), "v", [], probs).count() == 0


def test_a_row_tries_only_the_quantiles_near_its_place(spark):
    n, probs = 100_000, np.linspace(0, 1, 5_000).tolist()  # half a billion pairs of row and quantile
    df = spark.range(n).select((F.col("id") * F.col("id")).cast("double").alias("v"))
    found = {r["p"]: r["q"] for r in exact_quantiles(df, "v", [], probs).collect()}
    assert found == dict(zip(probs, map(pytest.approx, np.quantile(np.arange(n, dtype=float) ** 2, probs))))
