import numpy as np
import pandas as pd

from strata.operators.glm import (FoldGram, _newton, elastic_net_exact, few_partitions, least_squares, logistic_newton,
                                  ridge_solve, summed_partials)


def _frame(spark, x, y, folds=None):
    pdf = pd.DataFrame(x, columns=[f"x{i}" for i in range(x.shape[1])])
    pdf["y"] = y
    if folds is not None:
        pdf["fold"] = folds
    return spark.createDataFrame(pdf).repartition(3)


def test_fold_gram_gives_least_squares_and_ridge(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = x @ np.array([1.0, -2.0, 0.5, 3.0]) + rng.normal(size=300)
    folds = rng.integers(0, 3, 300)
    g = FoldGram.compute(_frame(spark, x, y, folds), [f"x{i}" for i in range(4)], "y", "fold", folds=3)
    xtx, xty, _yty, n = g.total()
    assert n == 300
    assert np.allclose(least_squares(xtx, xty)[0], np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-10)
    assert np.allclose(ridge_solve(xtx, xty, 5.0), np.linalg.solve(x.T @ x + 5 * np.eye(4), x.T @ y))
    keep = folds != 1
    assert np.allclose(g.excluding(1)[0], x[keep].T @ x[keep])


def test_dependent_columns_give_the_smallest_estimates():
    rng = np.random.default_rng(8)
    levels = np.eye(3)[rng.integers(0, 3, 200)]
    x = np.hstack([rng.normal(size=(200, 2)), levels, levels[:, :1] + levels[:, 1:2], np.zeros((200, 1))])
    y = rng.normal(size=200)
    beta, inverse, rank = least_squares(x.T @ x, x.T @ y)
    best, _, true_rank, _ = np.linalg.lstsq(x, y, rcond=None)
    assert rank == true_rank == 5 and np.allclose(beta, best, atol=1e-9)
    assert np.allclose(inverse, np.linalg.pinv(x) @ np.linalg.pinv(x).T, atol=1e-9)


def test_elastic_net_matches_soft_threshold_on_orthogonal_design():
    # with A = I the solution is soft-thresholding divided by (1 + l2)
    c = np.array([[3.0, -0.5, 0.2, -4.0]])
    a = np.eye(4)[None]
    for l1, l2 in ((1.0, 0.0), (0.3, 0.7)):
        got = elastic_net_exact(a, c, np.array([l1]), np.array([l2]))[0]
        want = np.sign(c[0]) * np.maximum(np.abs(c[0]) - l1, 0) / (1 + l2)
        assert np.allclose(got, want, atol=1e-9)


def test_elastic_net_meets_its_conditions_at_every_penalty():
    rng = np.random.default_rng(14)
    levels = np.eye(4)[rng.integers(0, 4, 300)]
    x = np.hstack([rng.normal(size=(300, 6)) @ np.diag([1, 1, 50, 1, 0.01, 1]), levels, levels, np.ones((300, 1)), np.zeros((300, 1))])
    a, c = x.T @ x / 300, x.T @ (x @ rng.normal(size=16) * 100 + rng.normal(size=300)) / 300
    start = None
    for alpha in (1e3, 10.0, 1.0, 0.01, 1e-5):
        l1, l2 = np.array([alpha, alpha / 2]), np.array([0.0, alpha / 2])
        start = elastic_net_exact(np.array([a, a]), np.array([c, c]), l1, l2, start=start)
        for i, b in enumerate(start):
            slope = c - a @ b - l2[i] * b
            assert (np.abs(slope) <= l1[i] + 1e-8).all()
            assert np.allclose(slope[b != 0], l1[i] * np.sign(b[b != 0]), atol=1e-8)


def test_newton_halves_steps_that_overshoot():
    def evaluate(w):  # log cosh: full steps diverge from 2 on
        return [(float(np.log(np.cosh(v[0]))), np.tanh(v), np.array([[1 / np.cosh(v[0]) ** 2]])) for v in w]

    assert np.allclose(_newton(evaluate, np.array([[2.0], [0.5]]), 1e-9), 0, atol=1e-8)


def test_logistic_newton_satisfies_optimality(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    p = 1 / (1 + np.exp(-(x @ np.array([1.5, -1.0, 0.0]) + 0.3)))
    y = (rng.uniform(size=400) < p).astype(float)
    fit = logistic_newton(_frame(spark, x, y), ["x0", "x1", "x2"], "y", [2.0])
    w = fit["weights"][0]
    xi = np.hstack([x, np.ones((400, 1))])
    pr = 1 / (1 + np.exp(-xi @ w))
    grad = 2.0 * xi.T @ (pr - y) + np.r_[w[:3], 0.0]
    assert np.max(np.abs(grad)) < 1e-6


def test_a_pass_gathers_sums_per_core_and_not_per_partition(spark):
    most = 4 * spark.sparkContext.defaultParallelism
    rows = spark.range(5 * most, numPartitions=5 * most)
    assert few_partitions(rows).rdd.getNumPartitions() == most
    assert summed_partials(rows, ["id"], lambda pdf: np.array([pdf["id"].sum(), len(pdf)]), 2).tolist() == [sum(range(5 * most)), 5 * most]
