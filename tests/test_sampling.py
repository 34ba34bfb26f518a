import numpy as np
from strata.operators.resampling import poisson_weights
from strata.plans import star


def test_sample_with_replacement_is_repeatable(spark, sf001):
    a = star.sample_with_replacement(spark, sf001, n=300, seed=3)
    b = star.sample_with_replacement(spark, sf001, n=300, seed=3)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    assert a.count() == 300
    keys = {r[0] for r in spark.read.parquet(f"{sf001}/customer.parquet").select("c_custkey").collect()}
    assert all(r["c_custkey"] in keys for r in a.collect())


def test_poisson_weights_have_unit_mean_and_variance():
    w = poisson_weights(np.arange(5000), np.arange(40), seed=1)
    assert abs(w.mean() - 1) < 0.02 and abs(w.var() - 1) < 0.05
    assert np.array_equal(w, poisson_weights(np.arange(5000), np.arange(40), seed=1))
