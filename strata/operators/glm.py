"""Linear and logistic models from distributed sufficient statistics.

Every task reduces its rows to small per-fold (or per-model) matrices, which
are summed with MLlib's ``Summarizer`` (one buffer per task, merged in a tree).
Only small p x p matrices reach the driver, where the models are solved; wide
models are solved in the tasks that add up their sums:

* least squares, ridge, lasso and elastic net need the per-fold Gram matrix
  X'X, X'y and y'y, so a whole cross-validation grid costs one data pass, and
  held-out errors come from the held-out fold's own Gram matrix;
* logistic regression uses Newton's method, where one pass per iteration
  computes the gradient and Hessian of every (fold, penalty) model at once.

Scoring applies the fitted coefficients as Column expressions.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


RANK_TOLERANCE = 1e-12  # share of the largest eigenvalue; rounding in sums of products stays below it
OPTIMALITY = 1e-11  # how far, as a share of the largest correlation, a condition may be missed by rounding


def few_partitions(df: DataFrame) -> DataFrame:
    """``df`` in at most four partitions a core, for repeated passes.

    Each task of a pass returns sums of a fixed size, so what a pass gathers follows the
    cores at work and not the size of the table. Rows are not shuffled.
    """
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)


def summed_partials(df: DataFrame, cols: list[str],
                    partial: Callable[[pd.DataFrame], np.ndarray], length: int) -> np.ndarray:
    """Sum ``partial(batch)`` (a vector of ``length``) over all rows of ``df``."""
    schema = T.StructType([T.StructField("v", T.ArrayType(T.DoubleType()))])

    def per_task(batches: Iterator[pd.DataFrame]):
        acc = np.zeros(length)
        for pdf in batches:
            if len(pdf):
                acc += partial(pdf)
        yield pd.DataFrame({"v": [acc.tolist()]})

    parts = few_partitions(df.select(*cols)).mapInPandas(per_task, schema)
    total = parts.select(Summarizer.sum(array_to_vector("v")).alias("s")).first()["s"]
    return np.asarray(total.toArray()) if total is not None else np.zeros(length)


def solved_partials(df: DataFrame, cols: list[str], partial: Callable[[pd.DataFrame], np.ndarray], models: int, length: int,
                    solve: Callable[[int, np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """``solve(model, sums)`` of every model; ``partial(batch)`` is an array (models, length), summed over all rows.

    Sums that hold a matrix for each model are solved in the tasks that add them up, one
    model a row, so only the solutions reach the driver.
    """
    schema = "model int, v array<double>"

    def per_task(batches: Iterator[pd.DataFrame]):
        acc = np.zeros((models, length))
        for pdf in batches:
            if len(pdf):
                acc += partial(pdf)
        for i in range(models):
            yield pd.DataFrame({"model": [i], "v": [acc[i]]})

    def finish(batches: Iterator[pd.DataFrame]):
        for pdf in batches:
            yield pd.DataFrame({"model": pdf["model"], "v": [solve(i, v) for i, v in zip(pdf["model"], pdf["v"])]})

    parts = few_partitions(df.select(*cols)).mapInPandas(per_task, schema)
    sums = parts.groupBy("model").agg(vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("v"))
    found = {r["model"]: np.array(r["v"]) for r in sums.mapInPandas(finish, schema).collect()}
    return [found[i] if i in found else solve(i, np.zeros(length)) for i in range(models)]


def _upper(matrix: np.ndarray) -> np.ndarray:
    """The upper triangle of a symmetric matrix, row by row."""
    return matrix[np.triu_indices(len(matrix))]


def _symmetric(upper: np.ndarray, size: int) -> np.ndarray:
    """The symmetric matrix with this upper triangle."""
    out = np.zeros((size, size))
    out[np.triu_indices(size)] = upper
    return out + np.triu(out, 1).T


def _matrix(pdf: pd.DataFrame, x_cols: list[str]) -> np.ndarray:
    return pdf[x_cols].to_numpy(dtype=np.float64)


class FoldGram:
    """X'X, X'y, y'y and n per fold (fold -1 holds rows without a fold)."""

    def __init__(self, xtx: np.ndarray, xty: np.ndarray, yty: np.ndarray, n: np.ndarray,
                 sx: np.ndarray, sy: np.ndarray):
        self.xtx, self.xty, self.yty, self.n, self.sx, self.sy = xtx, xty, yty, n, sx, sy

    def total(self, folds=None):
        idx = range(len(self.n)) if folds is None else folds
        idx = list(idx)
        return (self.xtx[idx].sum(0), self.xty[idx].sum(0), float(self.yty[idx].sum()),
                float(self.n[idx].sum()))

    def excluding(self, k: int):
        return self.total([j for j in range(len(self.n)) if j != k])

    @staticmethod
    def compute(df: DataFrame, x_cols: list[str], y_col: str, fold_col: str | None,
                folds: int = 1) -> "FoldGram":
        p = len(x_cols)
        block = p * p + p + 1 + 1 + p + 1

        def partial(pdf: pd.DataFrame) -> np.ndarray:
            out = np.zeros((folds, block))
            x = _matrix(pdf, x_cols)
            y = pdf[y_col].to_numpy(dtype=np.float64)
            f = pdf[fold_col].to_numpy() if fold_col else np.zeros(len(pdf), dtype=int)
            for k in range(folds):
                m = f == k
                if not m.any():
                    continue
                xk, yk = x[m], y[m]
                out[k] = np.concatenate([(xk.T @ xk).ravel(), xk.T @ yk, [yk @ yk], [m.sum()],
                                         xk.sum(0), [yk.sum()]])
            return out.ravel()

        cols = [*x_cols, y_col] + ([fold_col] if fold_col else [])
        flat = summed_partials(df, cols, partial, folds * block).reshape(folds, block)
        xtx = flat[:, :p * p].reshape(folds, p, p)
        xty = flat[:, p * p:p * p + p]
        yty = flat[:, p * p + p]
        n = flat[:, p * p + p + 1]
        sx = flat[:, p * p + p + 2:p * p + 2 * p + 2]
        sy = flat[:, -1]
        return FoldGram(xtx, xty, yty, n, sx, sy)


def sse(beta: np.ndarray, xtx: np.ndarray, xty: np.ndarray, yty: float) -> float:
    """Residual sum of squares of ``beta`` from Gram statistics."""
    return float(yty - 2 * beta @ xty + beta @ xtx @ beta)


def least_squares(xtx: np.ndarray, xty: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Estimates, pseudo-inverse of X'X and rank of X, from the eigenvalues of X'X.

    Where columns depend on each other, the solution with the smallest sum of squares
    is taken. Directions whose eigenvalue is within rounding of 0 count as dependent
    for all three.
    """
    values, vectors = np.linalg.eigh(xtx)
    real = values > max(values.max(initial=0.0), 0.0) * RANK_TOLERANCE
    kept = vectors[:, real]
    inverse = kept / values[real] @ kept.T
    return inverse @ xty, inverse, int(real.sum())


def ridge_solve(xtx: np.ndarray, xty: np.ndarray, alpha: float) -> np.ndarray:
    """argmin ||y - Xb||^2 + alpha ||b||^2."""
    return np.linalg.solve(xtx + alpha * np.eye(len(xty)), xty)


def dot_expr(cols: list[str], coefs, intercept: float = 0.0) -> Column:
    """sum_j coef_j x_j + intercept as a Column expression."""
    expr = F.lit(float(intercept))
    for c, w in zip(cols, coefs):
        expr = expr + F.col(c) * F.lit(float(w))
    return expr


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _newton(evaluate: Callable[[np.ndarray], list[tuple[float, np.ndarray, np.ndarray]]], w: np.ndarray,
            tol: float) -> np.ndarray:
    """Minimise several convex objectives at once; ``evaluate`` gives each model's objective, gradient and Hessian."""
    return _descend(lambda now: [(objective, np.linalg.solve(hessian, gradient)) for objective, gradient, hessian in evaluate(now)], w, tol)


def _descend(evaluate: Callable[[np.ndarray], list[tuple[float, np.ndarray]]], w: np.ndarray, tol: float) -> np.ndarray:
    """Minimise several convex objectives at once, starting from the rows of ``w``.

    ``evaluate`` gives each model's objective and Newton step. A step that raises an
    objective is halved until it does not, so every model comes to rest; the search
    ends once no step is longer than ``tol``, relative to the weights.
    """
    w, base, step, least = w.copy(), w.copy(), np.zeros_like(w), np.full(len(w), np.inf)
    while True:
        for i, (objective, newton_step) in enumerate(evaluate(w)):
            if objective <= least[i] + 1e-13 * abs(objective):
                base[i], least[i], step[i] = w[i], objective, newton_step
            else:
                step[i] /= 2
        w = base - step
        if np.all(np.abs(step).max(1) <= tol * np.maximum(1.0, np.abs(base).max(1))):
            return w


def logistic_newton(df: DataFrame, x_cols: list[str], y_col: str, cs: list[float],
                    fold_col: str | None = None, folds: int = 0, tol: float = 1e-9) -> dict:
    """L2 logistic regression with an unpenalised intercept, for every (held-out fold, C).

    The objective is 0.5 ||w||^2 + C * sum of log losses. Models are indexed by
    (fold, c) where fold -1 means "fit on all rows"; with ``folds`` > 0 the
    held-out accuracy of each (fold, c) model is returned too.
    """
    p = len(x_cols) + 1
    plan = [(-1, c) for c in cs] + [(k, c) for k in range(folds) for c in cs]
    m = len(plan)
    w = np.zeros((m, p))
    penalty = np.eye(p)
    penalty[-1, -1] = 0.0
    block = p + p * p + 1
    cols = [*x_cols, y_col] + ([fold_col] if fold_col else [])

    def evaluate(current: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray]]:
        def partial(pdf: pd.DataFrame) -> np.ndarray:
            x = np.hstack([_matrix(pdf, x_cols), np.ones((len(pdf), 1))])
            y = pdf[y_col].to_numpy(dtype=np.float64)
            f = pdf[fold_col].to_numpy() if fold_col else np.full(len(pdf), -2)
            out = np.zeros((m, block))
            for i, (k, _c) in enumerate(plan):
                keep = f != k
                if not keep.any():
                    continue
                xk, yk = x[keep], y[keep]
                score = xk @ current[i]
                pr = _sigmoid(score)
                out[i, :p] = xk.T @ (pr - yk)
                out[i, p:p + p * p] = (xk.T @ (xk * (pr * (1 - pr))[:, None])).ravel()
                out[i, -1] = np.sum(np.logaddexp(0, score) - yk * score)
            return out.ravel()

        stats = summed_partials(df, cols, partial, m * block).reshape(m, block)
        return [(c * stats[i, -1] + 0.5 * current[i] @ penalty @ current[i], c * stats[i, :p] + penalty @ current[i],
                 c * stats[i, p:p + p * p].reshape(p, p) + penalty) for i, (_k, c) in enumerate(plan)]

    w = _newton(evaluate, w, tol)
    result = {"plan": plan, "weights": w}
    if folds:
        final = w.copy()

        def scored(pdf: pd.DataFrame) -> np.ndarray:
            x = np.hstack([_matrix(pdf, x_cols), np.ones((len(pdf), 1))])
            y = pdf[y_col].to_numpy(dtype=np.float64)
            f = pdf[fold_col].to_numpy()
            out = np.zeros((m, 2))
            for i, (k, _c) in enumerate(plan):
                if k < 0:
                    continue
                held = f == k
                pred = (_sigmoid(x[held] @ final[i]) >= 0.5).astype(float)
                out[i] = [np.sum(pred == y[held]), held.sum()]
            return out.ravel()

        acc = summed_partials(df, cols, scored, m * 2).reshape(m, 2)
        result["accuracy"] = acc
    return result


def choose_c_by_cv(result: dict, cs: list[float], folds: int) -> tuple[float, np.ndarray]:
    """The C with the best mean held-out accuracy (smallest C on ties), and its full-data weights."""
    plan, acc = result["plan"], result["accuracy"]
    means = []
    for c in cs:
        rows = [acc[i, 0] / acc[i, 1] for i, (k, cc) in enumerate(plan) if k >= 0 and cc == c and acc[i, 1] > 0]
        means.append(np.mean(rows) if rows else -np.inf)
    best = int(np.argmax(means))
    full = [i for i, (k, cc) in enumerate(plan) if k < 0 and cc == cs[best]][0]
    return cs[best], result["weights"][full]


def logistic_probability(x_cols: list[str], weights: np.ndarray) -> Column:
    z = dot_expr(x_cols, weights[:-1], weights[-1])
    return 1.0 / (1.0 + F.exp(-z))


def standardize_exprs(df: DataFrame, cols: list[str], ddof: int = 0) -> tuple[dict, dict]:
    """Means and sds of ``cols`` over ``df`` (one aggregate pass), as Python floats."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"),
                 (F.stddev_pop(c) if ddof == 0 else F.stddev_samp(c)).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return ({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})


def apply_standardize(df: DataFrame, means: dict, sds: dict) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(means[c])) / F.lit(sds[c] if sds[c] else 1.0)
                           for c in means})


def probability_array(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))


def elastic_net_batch(a: np.ndarray, c: np.ndarray, l1: np.ndarray, l2: np.ndarray,
                      tol: float = 1e-7, max_sweeps: int = 3_000,
                      start: np.ndarray | None = None) -> np.ndarray:
    """Solve many elastic-net problems at once by coordinate descent.

    Problem m minimises 0.5 b'A_m b - c_m'b + l1_m |b|_1 + 0.5 l2_m ||b||^2, which
    is (1/2n)||y - Xb||^2 + ... with A = X'X / n and c = X'y / n. Each coordinate
    step updates every problem together, so the Python loop runs over
    coordinates only.
    """
    m, p = c.shape
    b = np.zeros((m, p)) if start is None else start.copy()
    grad = c - np.einsum("mij,mj->mi", a, b)
    diag = np.einsum("mii->mi", a)
    active = np.ones(m, dtype=bool)
    for _ in range(max_sweeps):
        max_delta = np.zeros(m)
        for j in range(p):
            dj = diag[:, j]
            old = b[:, j].copy()
            rho = grad[:, j] + dj * old
            new = np.where(dj > 0, np.sign(rho) * np.maximum(np.abs(rho) - l1, 0.0) / (dj + l2 + 1e-300), 0.0)
            new = np.where(active, new, old)
            delta = new - old
            if np.any(delta != 0):
                grad -= a[:, :, j] * delta[:, None]
                b[:, j] = new
            max_delta = np.maximum(max_delta, np.abs(delta))
        scale = np.maximum(np.max(np.abs(b), axis=1), 1e-12)
        active &= max_delta > tol * scale
        if not active.any():
            break
    return b


def _signed_support(a: np.ndarray, c: np.ndarray, l1: float, b: np.ndarray) -> np.ndarray:
    """argmin 0.5 b'Ab - c'b + l1 |b|_1 from ``b`` on, exact up to rounding.

    With the signs of the non-zero weights fixed the problem is a linear system. Weights
    move towards its solution and leave at 0; once there, the weight that breaks its
    optimality condition most joins. A column that depends on the others takes the
    place of one of them, along the direction that leaves the fit as it is.
    """
    b, slack = b.copy(), OPTIMALITY * max(np.abs(c).max(initial=0.0), 1e-300)
    on = [int(j) for j in np.flatnonzero(b)]
    sign = np.sign(b)
    for _ in range(200 * len(c) + 200):
        if on:
            goal = np.linalg.solve(a[np.ix_(on, on)], c[on] - l1 * sign[on])
            turned = np.flatnonzero(goal * sign[on] <= 0)
            if len(turned):
                share = np.abs(b[on][turned]) / np.maximum(np.abs(b[on][turned] - goal[turned]), 1e-300)
                first = turned[share.argmin()]
                b[on] += min(share.min(), 1.0) * (goal - b[on])
                b[on[first]] = 0.0
                del on[first]
                continue
            b[on] = goal
        slope = c - a @ b
        excess = np.abs(slope) - l1
        excess[on] = 0.0
        j = int(excess.argmax())
        if excess[j] <= slack:
            return b
        sign[j] = np.sign(slope[j])
        if on:
            same = np.linalg.solve(a[np.ix_(on, on)], a[on, j])
            if a[j, j] - a[j, on] @ same <= RANK_TOLERANCE ** 0.75 * a[j, j]:
                move = -same * sign[j]
                shrinks = np.flatnonzero(move * sign[on] < 0)
                steps = -b[on][shrinks] / move[shrinks]
                first = shrinks[steps.argmin()]
                b[on] += steps.min() * move
                b[j], b[on[first]] = steps.min() * sign[j], 0.0
                del on[first]
        on.append(j)
    raise ArithmeticError("the elastic net found no weights that meet its optimality conditions")


def elastic_net_exact(a: np.ndarray, c: np.ndarray, l1: np.ndarray, l2: np.ndarray,
                      start: np.ndarray | None = None) -> np.ndarray:
    """Many elastic-net problems: m minimises 0.5 b'A_m b - c_m'b + l1_m |b|_1 + 0.5 l2_m ||b||^2.

    Ends when every weight meets its optimality condition: with g = c - Ab - l2 b, g is
    l1 times the sign of a non-zero weight and within l1 of 0 for the others. Where
    columns depend on each other and l2 is 0, one of the minimisers is returned.
    """
    start = np.zeros(c.shape) if start is None else start
    return np.array([_signed_support(a[i] + l2[i] * np.eye(len(c[i])), c[i], l1[i], start[i]) for i in range(len(c))])


def multinomial_newton(df: DataFrame, array_col: str, y_col: str, classes: list[int], width: int, c: float = 1.0,
                       tol: float = 1e-8) -> np.ndarray:
    """Multinomial L2 logistic regression with unpenalised intercepts: weights (classes, width + 1), intercepts last.

    The objective is 0.5 ||w||^2 + C * sum of log losses. Newton's method takes about ten
    passes, where a method without the Hessian takes hundreds. Each of ``classes`` needs rows.
    """
    k, p = len(classes), width + 1
    size = k * p
    penalty = np.ones((k, p))
    penalty[:, -1] = 0.0
    penalty = penalty.ravel()
    shift = 1.0 - penalty  # the same added to all intercepts changes nothing

    def evaluate(current: np.ndarray) -> list[tuple[float, np.ndarray]]:
        w = current[0]

        def partial(pdf: pd.DataFrame) -> np.ndarray:
            loss, gradient, hessian = 0.0, np.zeros((k, p)), np.zeros((size, size))
            for start in range(0, len(pdf), 2048):
                part = pdf.iloc[start:start + 2048]
                x = np.hstack([np.vstack(part[array_col].to_numpy()), np.ones((len(part), 1))])
                y = np.searchsorted(classes, part[y_col].to_numpy())
                score = x @ w.reshape(k, p).T
                score -= score.max(1, keepdims=True)
                total = np.exp(score).sum(1)
                share = np.exp(score) / total[:, None]
                loss += np.sum(np.log(total) - score[np.arange(len(y)), y])
                weighted = share[:, :, None] * x[:, None, :]
                for i in range(k):
                    hessian[i * p:(i + 1) * p, i * p:(i + 1) * p] += weighted[:, i].T @ x
                weighted = weighted.reshape(len(x), size)
                hessian -= weighted.T @ weighted
                share[np.arange(len(y)), y] -= 1.0
                gradient += share.T @ x
            return np.concatenate([[loss], gradient.ravel(), _upper(hessian)])[None, :]

        def solve(_model: int, sums: np.ndarray) -> np.ndarray:
            hessian = c * _symmetric(sums[size + 1:], size) + np.diag(penalty)
            hessian += max(hessian.diagonal().max(), 1.0) / k * np.outer(shift, shift)
            step = np.linalg.solve(hessian, c * sums[1:size + 1] + penalty * w)
            return np.concatenate([[c * sums[0] + 0.5 * penalty @ w ** 2], step])

        found = solved_partials(df, [array_col, y_col], partial, 1, 1 + size + size * (size + 1) // 2, solve)
        return [(v[0], v[1:]) for v in found]

    return _descend(evaluate, np.zeros((1, size)), tol).reshape(k, p)


def squared_hinge_newton(df: DataFrame, x_cols: list[str] | None, y_col: str, classes: list,
                         c: float = 1.0, weight_col: str | None = None, array_col: str | None = None,
                         tol: float = 1e-8, mapped: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """One-vs-rest linear SVMs with squared hinge loss and an unpenalised intercept.

    Minimises 0.5 ||w||^2 + C sum_i s_i max(0, 1 - y_i (w.x_i + b))^2 for each class
    (y = +1 for that class, -1 otherwise; s_i optional row weights). The loss is
    differentiable, so generalised Newton steps converge in a few passes, and one
    pass serves every class. Features come from ``x_cols`` or from an array column;
    ``mapped`` makes the model's features from them in every pass, so that wide ones are
    never stored.
    """
    cols = ([array_col] if array_col else list(x_cols)) + [y_col] + ([weight_col] if weight_col else [])

    def matrix(pdf):
        x = np.vstack(pdf[array_col].to_numpy()) if array_col else _matrix(pdf, x_cols)
        return np.hstack([mapped(x) if mapped else x, np.ones((len(pdf), 1))])

    p = len(x_cols) if x_cols else int(df.select(F.size(array_col)).first()[0])
    p = 1 + (mapped(np.zeros((1, p))).shape[1] if mapped else p)
    k = len(classes)
    w = np.zeros((k, p))
    block = p + p * (p + 1) // 2 + 1
    reg = np.eye(p)
    reg[-1, -1] = 0.0

    def evaluate(current: np.ndarray) -> list[tuple[float, np.ndarray]]:
        def partial(pdf):
            x = matrix(pdf)
            lab = pdf[y_col].to_numpy()
            s = pdf[weight_col].to_numpy(dtype=np.float64) if weight_col else np.ones(len(pdf))
            out = np.zeros((k, block))
            for i, cls in enumerate(classes):
                y = np.where(lab == cls, 1.0, -1.0)
                margin = y * (x @ current[i])
                act = margin < 1
                xa, ya, sa = x[act], y[act], s[act]
                out[i, :p] = -2 * (xa.T @ (sa * ya * (1 - margin[act])))
                out[i, -1] = sa @ (1 - margin[act]) ** 2
                xa *= np.sqrt(2 * sa)[:, None]
                out[i, p:-1] = _upper(xa.T @ xa)
            return out

        def solve(i: int, row: np.ndarray) -> np.ndarray:
            v = current[i]
            step = np.linalg.solve(c * _symmetric(row[p:-1], p) + reg + 1e-10 * np.eye(p), c * row[:p] + reg @ v)
            return np.concatenate([[c * row[-1] + 0.5 * v @ reg @ v], step])

        return [(v[0], v[1:]) for v in solved_partials(df, cols, partial, k, block, solve)]

    return _descend(evaluate, w, tol)
