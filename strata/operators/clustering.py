"""Clustering operators on (vec_id, features array<double>) tables.

Pairwise work (silhouette, neighbourhoods) runs as a blocked nested loop: rows
are hashed into blocks of bounded size, every (query block, target block)
pair is one group, and each group returns only per-row aggregates or the pairs
within a radius, never the full cross product. Group size is bounded by the
block size, whatever the table size; the number of groups grows with the
square of the block count, which is the inherent cost of exact pairwise
statistics.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.glm import summed_partials
from strata.operators.ordering import global_positions
from strata.session import materialize, stored


MAX_BLOCK = 16_384  # rows of a block; every row is sent once for each pair of blocks it is in
CHUNK = 256  # rows whose distances to a block are held at once


def valid_vectors(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Rows whose vector is present, has no NULL entry and has the most common length."""
    clean = df.where(F.col(col).isNotNull() & (F.size(F.filter(col, lambda v: v.isNull())) == 0))
    sizes = clean.groupBy(F.size(col).alias("_len")).agg(F.count(F.lit(1)).alias("_n"))
    mode = sizes.select(F.min_by("_len", F.struct((-F.col("_n")).alias("n"), F.col("_len").alias("l")))).scalar()
    return clean.where(F.size(col) == mode).withColumn(
        "features", F.transform(col, lambda v: v.cast("double")))


def _blocks(df: DataFrame, n_rows, block_size: int | None) -> tuple[DataFrame, int]:
    """Hash rows into blocks of about ``block_size`` rows.

    Without an explicit size, blocks are made small enough that the block pairs
    keep every core busy, and never larger than MAX_BLOCK rows.
    """
    if block_size is None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        block_size = min(MAX_BLOCK, max(256, math.ceil(n_rows / max(1, math.isqrt(4 * cores)))))
    blocks = max(1, math.ceil(n_rows / block_size))
    return df.withColumn("_blk", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), blocks


def _pair_groups(df: DataFrame, blocks: int, cols: list[str]) -> DataFrame:
    """Each row as a query in (its block, j) and as a target in (i, its block), for all i, j."""
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = df.select(*cols, F.col("_blk").alias("_qb"), F.explode(others).alias("_rb"),
                        F.lit(True).alias("_query"))
    refs = df.select(*cols, F.explode(others).alias("_qb"), F.col("_blk").alias("_rb"),
                     F.lit(False).alias("_query"))
    return queries.unionByName(refs)


def _split(pdf: pd.DataFrame):
    q = pdf[pdf["_query"]]
    r = pdf[~pdf["_query"]]
    xq = np.vstack(q["features"].to_numpy()) if len(q) else np.zeros((0, 0))
    xr = np.vstack(r["features"].to_numpy()) if len(r) else np.zeros((0, 0))
    return q, r, xq, xr


def _product_distances(xq: np.ndarray, xr: np.ndarray, pairs: int = 1 << 16) -> np.ndarray:
    """Euclidean distances from inner products, many times faster than from differences.

    Products cancel for vectors close to each other, so short distances are taken again
    from differences, ``pairs`` at a time. The relative error stays below 1e-9.
    """
    scale = np.einsum("qd,qd->q", xq, xq)[:, None] + np.einsum("rd,rd->r", xr, xr)
    square = scale - 2 * (xq @ xr.T)
    near, other = np.nonzero(~(square > 1e-4 * scale))  # not finite ones too
    for start in range(0, len(near), pairs):
        i, j = near[start:start + pairs], other[start:start + pairs]
        diff = xq[i] - xr[j]
        square[i, j] = np.einsum("pd,pd->p", diff, diff)
    return np.sqrt(square, out=square)


def _distances(xq: np.ndarray, xr: np.ndarray, chunk: int = 64) -> np.ndarray:
    """Exact Euclidean distances from differences (no cancellation), a chunk of queries at a time."""
    out = np.empty((len(xq), len(xr)))
    for start in range(0, len(xq), chunk):
        diff = xq[start:start + chunk, None, :] - xr[None, :, :]
        out[start:start + chunk] = np.sqrt(np.einsum("qrd,qrd->qr", diff, diff))
    return out


def _within(xq: np.ndarray, xr: np.ndarray, eps: float, pairs: int = 1 << 16) -> np.ndarray:
    """Which pairs are at most ``eps`` apart: by inner products, and by differences where rounding could decide."""
    scale = np.einsum("qd,qd->q", xq, xq)[:, None] + np.einsum("rd,rd->r", xr, xr)
    excess = scale - 2 * (xq @ xr.T) - eps * eps
    near = excess <= 0
    unsure, other = np.nonzero(~(np.abs(excess) > 1e-9 * (scale + eps * eps)))  # not finite ones too
    for start in range(0, len(unsure), pairs):
        i, j = unsure[start:start + pairs], other[start:start + pairs]
        diff = xq[i] - xr[j]
        near[i, j] = np.sqrt(np.einsum("pd,pd->p", diff, diff)) <= eps
    return near


def cluster_distance_sums(df: DataFrame, cluster: str, block_size: int | None = None) -> DataFrame:
    """For every row and every cluster: the sum of Euclidean distances to that cluster's
    members and their count (vec_id, ref_cluster, dist_sum, members)."""
    n = df.select(F.count(F.lit(1))).first()[0]
    blocked, blocks = _blocks(df.select("vec_id", "features", F.col(cluster).alias("_c")), n, block_size)
    groups = _pair_groups(blocked, blocks, ["vec_id", "features", "_c"])
    schema = "vec_id long, ref_cluster long, dist_sum double, members long"

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        q, r, xq, xr = _split(pdf)
        if not len(q) or not len(r):
            return pd.DataFrame({"vec_id": [], "ref_cluster": [], "dist_sum": [], "members": []})
        order = np.argsort(r["_c"].to_numpy(), kind="stable")
        labels, starts, members = np.unique(r["_c"].to_numpy()[order], return_index=True, return_counts=True)
        xr = xr[order]
        total = np.vstack([np.add.reduceat(_product_distances(xq[i:i + CHUNK], xr), starts, axis=1) for i in range(0, len(xq), CHUNK)])
        return pd.DataFrame({"vec_id": np.repeat(q["vec_id"].to_numpy(), len(labels)), "ref_cluster": np.tile(labels, len(q)),
                             "dist_sum": total.ravel(), "members": np.tile(members, len(q))})

    partial = groups.groupBy("_qb", "_rb").applyInPandas(sums, schema)
    return partial.groupBy("vec_id", "ref_cluster").agg(F.sum("dist_sum").alias("dist_sum"),
                                                        F.sum("members").alias("members"))


def silhouette(df: DataFrame, cluster: str, block_size: int | None = None) -> DataFrame:
    """Per row: a, b and (b - a) / max(a, b) with Euclidean distances; 0 for a cluster of one;
    b and the value are NULL when there is a single cluster."""
    sums = cluster_distance_sums(df, cluster, block_size)
    own = df.select("vec_id", F.col(cluster).cast("long").alias("_own"))
    j = sums.join(own, "vec_id")
    mine = F.col("ref_cluster") == F.col("_own")
    agg = j.groupBy("vec_id").agg(
        F.max(F.when(mine, F.col("dist_sum"))).alias("_s"),
        F.max(F.when(mine, F.col("members"))).alias("_m"),
        F.min(F.when(~mine, F.col("dist_sum") / F.col("members"))).alias("b"))
    a = F.when(F.col("_m") > 1, F.col("_s") / (F.col("_m") - 1)).otherwise(F.lit(0.0))
    s = (F.when(F.col("b").isNull(), None).when(F.col("_m") <= 1, F.lit(0.0))
         .otherwise(F.try_divide(F.col("b") - a, F.greatest(a, F.col("b")))))
    return agg.select("vec_id", a.alias("a"), "b", s.alias("silhouette"))


class PivotGroups:
    """Vectors grouped around pivots, so that only groups within reach are compared.

    Every row of ``rows`` belongs to its nearest pivot (``own``) and may visit each group
    that can hold a row within ``eps`` of it: by the triangle inequality, those whose
    pivot is no farther than the group's radius and ``eps``. Groups and their visitors are
    dealt into blocks of bounded size. The pivots, at most MAX_PIVOTS, and figures about
    them are all that reaches the driver.
    """

    MAX_PIVOTS = 2048

    def __init__(self, df: DataFrame, eps: float, block_size: int | None = None):
        self.eps, self.block_size = eps, block_size or 2048
        wanted = min(self.MAX_PIVOTS, max(1, df.count() * 4 // self.block_size))
        chosen = df.orderBy(F.xxhash64("features"), "vec_id").limit(wanted).select("features").collect()
        self.pivots = np.array([r["features"] for r in chosen]).reshape(len(chosen), -1)
        nearest = self._per_row("own int, far double", lambda d: pd.DataFrame({"own": d.argmin(1), "far": d.min(1)}))
        # stored, as a row between two pivots must keep the group whose radius covers it
        placed = stored(df.withColumn("_g", nearest("features")).select(*df.columns, "_g.own", "_g.far"))
        self.radius, self.sizes = np.full(len(chosen), -np.inf), np.zeros(len(chosen), int)
        for r in placed.groupBy("own").agg(F.count(F.lit(1)).alias("n"), F.max(F.when(~F.isnan("far"), F.col("far"))).alias("far")).collect():
            self.radius[r["own"]], self.sizes[r["own"]] = -np.inf if r["far"] is None else r["far"], r["n"]
        self.rows = placed.drop("far")

    def _blocks(self, rows: int) -> int:
        return max(1, math.ceil(rows / self.block_size))

    def _per_row(self, kind: str, use):
        pivots = self.pivots

        def run(features: pd.Series):
            x = np.vstack(features.to_numpy()) if len(features) else np.zeros((0, pivots.shape[1]))
            found = [use(_product_distances(x[i:i + CHUNK], pivots)) for i in range(0, max(len(x), 1), CHUNK)]
            return pd.concat(found, ignore_index=True)

        run.__annotations__ = {"features": pd.Series, "return": pd.DataFrame if " " in kind else pd.Series}
        return F.pandas_udf(run, kind)

    def _sized(self, rows: DataFrame, visits: dict[int, int]) -> DataFrame:
        table = [(h, self._blocks(int(n)), self._blocks(visits.get(h, 0))) for h, n in enumerate(self.sizes)]
        return rows.join(F.broadcast(rows.sparkSession.createDataFrame(table, "own int, parts int, turns int")), "own")

    def compare_at_home(self, members: DataFrame, use, schema: str) -> DataFrame:
        """``use(rows, rows, near)`` for every block of ``members``, each with itself only."""
        eps = self.eps

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            x = np.vstack(pdf["features"].to_numpy())
            return use(pdf, pdf, _within(x, x, eps))

        dealt = self._sized(members, {}).withColumn("parts", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
        return dealt.groupBy("own", "parts").applyInPandas(run, schema)

    def compare(self, visitors: DataFrame, members: DataFrame, use, schema: str) -> DataFrame:
        """``use(visitors, members, near)`` for every block of visitors and members within reach of each other."""
        eps, reach = self.eps, (self.radius + self.eps) * (1 + 1e-8)
        reached = self._per_row("array<int>", lambda d: pd.Series([np.flatnonzero(row) for row in d <= reach], dtype=object))
        visiting = visitors.drop("own").withColumn("own", F.explode(reached("features"))).select(*members.columns)
        visits = {r["own"]: r["count"] for r in visiting.groupBy("own").count().collect()}

        def dealt(rows: DataFrame, mine: str, others: str, query: bool) -> DataFrame:
            place = F.pmod(F.xxhash64("vec_id"), F.col(mine)).cast("int").alias(mine)
            return self._sized(rows, visits).select(*members.columns, place, F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others + "_"),
                                                    F.lit(query).alias("_query")).withColumnRenamed(others + "_", others)

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            q, r, xq, xr = _split(pdf)
            return use(q, r, _within(xq, xr, eps) if len(q) and len(r) else np.zeros((len(q), len(r)), bool))

        visited = members.where(F.col("own").isin([h for h, n in visits.items() if n]))
        both = dealt(visited, "parts", "turns", False).unionByName(dealt(visiting, "turns", "parts", True))
        return both.groupBy("own", "parts", "turns").applyInPandas(run, schema)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The first of the nearest centres of every row: by inner products, and by differences where rounding could decide."""
    size = np.einsum("cd,cd->c", centres, centres)
    score = size - 2 * (x @ centres.T)
    near = score.argmin(1)
    if len(centres) > 1:
        two = np.partition(score, 1, axis=1)
        unsure = np.flatnonzero(~(two[:, 1] - two[:, 0] > 1e-9 * (np.einsum("qd,qd->q", x, x) + size.max())))  # not finite ones too
        near[unsure] = _distances(x[unsure], centres).argmin(1)
    return near


def packed_rows(df: DataFrame) -> DataFrame:
    """``df`` (features, rows) as matrices of many rows each, spread over the cores, for repeated passes."""
    def pack(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"x": [np.vstack(pdf["features"].to_numpy()).astype(float).tobytes()],
                                    "n": [pdf["rows"].to_numpy(float).tobytes()]})

    cores = df.sparkSession.sparkContext.defaultParallelism
    spread = df.select("features", "rows").repartition(cores, F.xxhash64("features"))
    return spread.mapInPandas(pack, "x binary, n binary").persist()


def _summed_blocks(blocks: DataFrame, use, length: int) -> np.ndarray:
    """Sum ``use(features, rows)`` (a vector of ``length``) over the matrices of ``packed_rows``."""
    def partial(pdf: pd.DataFrame) -> np.ndarray:
        total = np.zeros(length)
        for x, n in zip(pdf["x"], pdf["n"]):
            rows = np.frombuffer(n)
            total += use(np.frombuffer(x).reshape(len(rows), -1), rows)
        return total

    return summed_partials(blocks, ["x", "n"], partial, length)


def member_sums(blocks: DataFrame, models: list[np.ndarray]) -> list[np.ndarray]:
    """For the centres of each model: the sum of the rows nearest to each centre, a check sum of them and their number.

    One pass serves all models. Sums of fractions depend on the order in which tasks end;
    the last two figures are whole numbers and stay the same while no assignment changes.
    """
    width = models[0].shape[1]

    def use(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
        member = np.zeros((len(x), sum(map(len, models))))
        first = 0
        for centres in models:
            member[np.arange(len(x)), first + _nearest(x, centres)] = rows
            first += len(centres)
        check = (np.ascontiguousarray(x).view(np.uint64).sum(1) >> np.uint64(20)) % np.uint64(1_000_003)
        return np.hstack([member.T @ x, (check @ member)[:, None], member.sum(0)[:, None]]).ravel()

    total = _summed_blocks(blocks, use, sum(map(len, models)) * (width + 2)).reshape(-1, width + 2)
    return np.split(total, np.cumsum([len(c) for c in models])[:-1])


def kmeans_costs(df: DataFrame, starts: list[np.ndarray], most: int) -> list[float]:
    """The sum of squared distances to the nearest centre, after k-means from each of ``starts``.

    All models share each pass over ``df`` (features). One ends when no assignment
    changes or after ``most`` rounds. A centre without rows stays where it is.
    """
    blocks = packed_rows(df.select("features", F.lit(1).alias("rows")))
    models, before, moving = [c.copy() for c in starts], [None] * len(starts), list(range(len(starts)))
    for _ in range(most):
        totals = dict(zip(moving, member_sums(blocks, [models[i] for i in moving])))
        moving = [i for i in moving if before[i] is None or not np.array_equal(totals[i][:, -2:], before[i])]
        for i in moving:
            held = totals[i][:, -1] > 0
            models[i][held] = totals[i][held, :-2] / totals[i][held, -1:]
            before[i] = totals[i][:, -2:]
        if not moving:
            break

    def costs(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.array([rows @ ((x - c[_nearest(x, c)]) ** 2).sum(1) for c in models])

    found = _summed_blocks(blocks, costs, len(models))
    blocks.unpersist()
    return found.tolist()


def kmeans(df: DataFrame, k: int, seed: int, sample: int = 10_000) -> tuple[DataFrame, np.ndarray]:
    """Euclidean k-means of ``df`` (features, rows), run until no assignment changes: (features, cluster), centres.

    ``features`` are distinct vectors and ``rows`` says how many rows have each. With
    fewer than ``k`` vectors there are as many clusters as vectors. The first centres
    are drawn from at most ``sample`` vectors, each with a chance that grows with its
    squared distance to those before it. A cluster that loses all members restarts at
    the vector farthest from its own centre. Equally near centres: the first wins.
    """
    points = df.select("features", "rows").persist()
    draw = np.random.default_rng(seed)
    chosen = points.orderBy(F.xxhash64(F.lit(seed), "features"), "features").limit(sample).collect()
    x, weight = np.array([r["features"] for r in chosen], float), np.array([r["rows"] for r in chosen], float)
    if not len(x):
        return points.select("features", F.lit(None).cast("int").alias("cluster")), np.zeros((0, 0))
    centres = x[[draw.choice(len(x), p=weight / weight.sum())]]
    while len(centres) < min(k, len(x)):
        far = _distances(x, centres).min(1) ** 2 * weight
        centres = np.vstack([centres, x[draw.choice(len(x), p=far / far.sum())]])
    size, before, blocks = len(centres), None, packed_rows(points)

    def placed(use, kind: str):
        def run(features: pd.Series):
            return use(_distances(np.vstack(features.to_numpy()), centres) if len(features) else np.zeros((0, size)))

        run.__annotations__ = {"features": pd.Series, "return": pd.Series}
        return F.pandas_udf(run, kind)

    while True:
        total, = member_sums(blocks, [centres])
        empty = np.flatnonzero(total[:, -1] == 0)
        if not len(empty) and before is not None and np.array_equal(total[:, -2:], before):
            blocks.unpersist()
            return points.select("features", placed(lambda d: pd.Series(d.argmin(1)), "int")("features").alias("cluster")), centres
        held = total[:, -1] > 0
        centres = centres.copy()
        centres[held] = total[held, :-2] / total[held, -1:]
        if len(empty):  # one at a time, so that two clusters do not restart at one vector
            distance = placed(lambda d: pd.Series(d[:, held].min(1)), "double")("features")
            centres[empty[0]] = points.select("features", distance.alias("far")).orderBy(F.desc("far"), "features").first()["features"]
        before = total[:, -2:]


def spanning_links(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs (row, column) of the True cells of ``near`` that connect all that they connect, as few as possible."""
    rows_left, columns_left = near.any(1), near.any(0)
    found: tuple[list[int], list[int]] = ([], [])
    for start in np.flatnonzero(rows_left):
        if not rows_left[start]:
            continue
        rows_left[start], open_rows = False, [start]
        while open_rows:
            row = open_rows.pop()
            for column in np.flatnonzero(near[row] & columns_left):
                columns_left[column] = False
                new = np.flatnonzero(near[:, column] & rows_left)
                rows_left[new] = False
                open_rows += new.tolist()
                found[0].extend([row, *new])
                found[1].extend([column] * (1 + len(new)))
    return found


def nearest_neighbours(df: DataFrame, k: int, block_size: int | None = None) -> DataFrame:
    """The k nearest other rows of every row: (src, dst, dist)."""
    n = df.select(F.count(F.lit(1))).first()[0]
    blocked, blocks = _blocks(df.select("vec_id", "features"), n, block_size)
    groups = _pair_groups(blocked, blocks, ["vec_id", "features"])

    def knn(pdf: pd.DataFrame) -> pd.DataFrame:
        q, r, xq, xr = _split(pdf)
        if not len(q) or not len(r):
            return pd.DataFrame({"src": [], "dst": [], "dist": []})
        qid, rid = q["vec_id"].to_numpy(), r["vec_id"].to_numpy()
        kk, found = min(k, len(r)), []
        for i in range(0, len(q), CHUNK):
            d = _product_distances(xq[i:i + CHUNK], xr)
            d[qid[i:i + CHUNK, None] == rid[None, :]] = np.inf
            idx = np.argpartition(d, kk - 1, axis=1)[:, :kk]
            found.append(pd.DataFrame({"src": np.repeat(qid[i:i + CHUNK], kk), "dst": rid[idx.ravel()],
                                       "dist": np.take_along_axis(d, idx, 1).ravel()}))
        near = pd.concat(found)
        return near[np.isfinite(near["dist"])]

    cand = groups.groupBy("_qb", "_rb").applyInPandas(knn, "src long, dst long, dist double")
    # at most k candidates per target block for each row: a bounded window
    w = Window.partitionBy("src").orderBy("dist", "dst")
    return cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component.

    Each round takes the minimum label over a node and its neighbours, then jumps
    to that label's own label (pointer jumping), which shortens label chains
    geometrically. ``edges`` holds (src, dst) in both directions. Labels are stored
    each round, so the lineage stays short and a round over few nodes shuffles once.
    """
    edges = stored(edges.select("src", "dst"))
    labels = stored(nodes.select("vec_id", F.col("vec_id").alias("comp"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():  # labels only fall, so this ends
        around = edges.join(labels.select(F.col("vec_id").alias("src"), "comp"), "src").select(
            F.col("dst").alias("vec_id"), "comp", F.lit(None).cast("long").alias("held"))
        least = (labels.select("vec_id", "comp", F.col("comp").alias("held")).unionAll(around)
                 .groupBy("vec_id").agg(F.min("comp").alias("least"), F.max("held").alias("held")))
        jump = labels.select(F.col("vec_id").alias("least"), "comp")
        labels = stored(least.where("held is not null").join(jump, "least")
                        .select("vec_id", "comp", (F.col("comp") < F.col("held")).alias("moved")))
    return labels.select("vec_id", "comp")


def dbscan(df: DataFrame, eps: float, min_points: int, block_size: int | None = None) -> DataFrame:
    """Density clusters: (vec_id, cluster, is_core); noise is -1; clusters are numbered by
    their smallest vec_id, border rows included; a border row joins the lowest-numbered neighbouring cluster.

    Equal vectors count as one with their number. Rows are first compared within their own
    block. One that finds ``min_points`` there is a core row, whatever lies elsewhere, so
    only the others look further. Linked core rows form parts, which the first row of each
    joins to others as far as it can. After that only rows outside the largest part look
    for links beyond their block: every missing link has an end there. Links are kept only
    as far as they connect, so what is stored grows with the rows.
    """
    rows = df.select("vec_id", "features")
    unique = rows.groupBy("features").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("same"))
    groups = PivotGroups(stored(unique), eps, block_size)
    unique = groups.rows

    def count(q: pd.DataFrame, r: pd.DataFrame, near: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"vec_id": q["vec_id"], "near": near @ r["same"].to_numpy(np.int64)})

    def count_at_home(q: pd.DataFrame, r: pd.DataFrame, near: np.ndarray) -> pd.DataFrame:
        return q[["vec_id", "features", "same", "own"]].assign(core=count(q, r, near)["near"] >= min_points)

    home = stored(groups.compare_at_home(unique, count_at_home, "vec_id long, features array<double>, same long, own int, core boolean"))
    unsure = home.where("not core").select(*unique.columns)
    found = groups.compare(unsure, unique, count, "vec_id long, near long").groupBy("vec_id").agg(F.sum("near").alias("near"))
    known = stored(home.where("core").select("vec_id", "features", "own", "core").unionAll(
        unsure.join(found, "vec_id").select("vec_id", "features", "own", F.col("near") >= min_points)))

    def link(q: pd.DataFrame, r: pd.DataFrame, near: np.ndarray) -> pd.DataFrame:
        core, close = q["core"].to_numpy(bool), near & r["core"].to_numpy(bool)
        one, other = spanning_links(close & core[:, None])
        edge, inner = np.nonzero(close & ~core[:, None])
        ids, members = q["vec_id"].to_numpy(), r["vec_id"].to_numpy()
        return pd.DataFrame({"src": ids[[*one, *edge]], "dst": members[[*other, *inner]], "core": [True] * len(one) + [False] * len(edge)})

    def joined(edges: DataFrame) -> DataFrame:
        edges = edges.where("src <> dst")
        return connected_components(inside.select("vec_id"), edges.select("src", "dst").unionAll(edges.select(F.col("dst"), F.col("src"))))

    inside, kind = known.where("core"), "src long, dst long, core boolean"
    parts = joined(groups.compare_at_home(inside, link, kind).select("src", "dst"))
    firsts = inside.join(parts.where("vec_id = comp").select("vec_id"), "vec_id").select(*known.columns)
    parts = joined(groups.compare(firsts, inside, link, kind).select("src", "dst").unionAll(parts.select("vec_id", "comp")))
    largest = parts.groupBy("comp").count().orderBy(F.desc("count"), "comp").limit(1).select("comp")
    outside = known.join(parts.join(F.broadcast(largest), "comp").select("vec_id"), "vec_id", "left_anti").select(*known.columns)
    links = stored(groups.compare(outside, known, link, kind))
    comps = joined(links.where("core").select("src", "dst").unionAll(parts.select(F.col("vec_id").alias("src"), F.col("comp").alias("dst"))))
    border = links.where("not core").select("src", F.col("dst").alias("vec_id")).join(comps, "vec_id").select("src", "comp")
    firsts = comps.select(F.col("vec_id").alias("src"), "comp").unionAll(border).groupBy("comp").agg(F.min("src").alias("first"))
    numbered = stored(global_positions(firsts, ["first"], name="cluster", start=0).select("comp", "cluster"))
    inner = comps.join(numbered, "comp").select("vec_id", "cluster", F.lit(True).alias("is_core"))
    outer = border.join(numbered, "comp").groupBy(F.col("src").alias("vec_id")).agg(F.min("cluster").alias("cluster"))
    placed = unique.join(inner.unionAll(outer.withColumn("is_core", F.lit(False))), "vec_id", "left").select("features", "cluster", "is_core")
    return rows.join(placed, "features").select("vec_id", F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"),
                                                F.coalesce("is_core", F.lit(False)).alias("is_core"))
