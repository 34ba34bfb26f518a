from math import comb

import numpy as np
from pyspark.sql import functions as F

from strata.operators.resampling import bootstrap_means, hypergeometric_draws, hypergeometric_table


def test_bootstrap_interval_matches_normal_theory(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(50, 10, 2000)
    df = spark.createDataFrame([(i, float(v), "g" if i % 2 else None) for i, v in enumerate(x)],
                               "k long, v double, grp string")
    means = bootstrap_means(df, "v", "k", "grp", reps=2000, seed=3)
    out = {r["grp"]: r for r in means.groupBy("grp").agg(
        F.percentile("mean", 0.025).alias("lo"), F.percentile("mean", 0.975).alias("hi"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert set(out) == {"g", None}
    for g, mask in (("g", np.arange(2000) % 2 == 1), (None, np.arange(2000) % 2 == 0)):
        m, se = x[mask].mean(), x[mask].std(ddof=1) / np.sqrt(mask.sum())
        assert out[g]["n"] == 2000
        assert abs(out[g]["lo"] - (m - 1.96 * se)) < 0.15 * se
        assert abs(out[g]["hi"] - (m + 1.96 * se)) < 0.15 * se


def test_hypergeometric_draws_are_repeatable_and_centred(spark):
    reps = spark.range(4000).select(F.col("id").alias("rep"))
    a = hypergeometric_draws(reps.repartition(1), "rep", F.lit(30), F.lit(70), F.lit(40), seed=2)
    b = hypergeometric_draws(reps.repartition(5), "rep", F.lit(30), F.lit(70), F.lit(40), seed=2)
    da = dict(a.select("rep", "drawn").collect())
    assert da == dict(b.select("rep", "drawn").collect())
    values = np.array(list(da.values()))
    assert values.min() >= 0 and values.max() <= 30
    assert abs(values.mean() - 12.0) < 0.2


def test_hypergeometric_table_matches_exact_probabilities_and_takes_large_counts():
    values, below = hypergeometric_table(7, 12, 9)
    exact = [comb(7, k) * comb(12, 9 - k) / comb(19, 9) for k in range(8)]
    assert values.tolist() == list(range(8))
    assert np.allclose(np.diff([0.0, *below]), exact)
    values, below = hypergeometric_table(3 * 10**9, 5 * 10**9, 10**9)
    mean = (np.diff([0.0, *below]) * values).sum()
    assert abs(mean - 10**9 * 3 / 8) < 1
