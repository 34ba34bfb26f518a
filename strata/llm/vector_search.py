"""Exact top-k search with vector approximations.

Every component is quantised to one of 256 cells. A scan of the cells alone bounds
each inner product from both sides; exact vectors are then read in the order of
their bounds, best first, until no unread vector can reach the k-th result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table

CELLS = 256
READ_AT_ONCE = 32
BLOCK = 16_384
QUERY_BLOCK = 4_096


class VectorApproximation:
    """Integer vectors with their cells: ``low + step * cell`` is the lower edge of a component's cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = self.vectors.min(0).astype(np.float64)
        self.step = (self.vectors.max(0) - self.low) / (CELLS - 1)
        width = np.where(self.step > 0, self.step, 1.0)
        self.cells = np.floor((self.vectors - self.low) / width).astype(np.uint8)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product each vector may have with ``query``."""
        edge = self.cells @ (self.step * query) + self.low @ query
        slack = 1e-9 * (np.abs(query) @ (np.abs(self.low) + CELLS * self.step)) + 1e-6
        return (edge + self.step @ np.minimum(query, 0) - slack, edge + self.step @ np.maximum(query, 0) + slack)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own; equal scores go to smaller ids."""
        least, most = self.bounds(query.astype(np.float64))
        other = np.flatnonzero(self.ids != query_id)
        if len(other) > k:
            sure = np.partition(least[other], len(other) - k)[len(other) - k]
            other = other[most[other] >= sure]
        order = other[np.argsort(-most[other], kind="stable")]
        best_i, best_s = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = 0
        while at < len(order) and (len(best_i) < k or most[order[at]] >= best_s[-1]):
            size = READ_AT_ONCE if len(best_i) < k else max(READ_AT_ONCE, at)
            read = order[at:at + size]
            i, s = np.concatenate([best_i, read]), np.concatenate([best_s, self.vectors[read] @ query])
            top = np.lexsort((self.ids[i], -s))[:k]
            best_i, best_s = i[top], s[top]
            at += size
        return self.ids[best_i], best_s


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
          id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k greatest inner products of each query with all other rows.

    Components are compared as floor(scale * x). Rows whose id or vector is null, or
    whose vector holds a null or non-finite component, take no part; vectors are
    compared with queries of their own length. Rows that repeat an id are
    candidates each, but never for that id's own query; a repeated query is answered once.

    Vectors and queries meet in blocks of bounded size: each vector goes once to
    every block of queries, and each query once to every block of vectors.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), F.size(vector).alias("size"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("x"))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if(F.coalesce("asks", F.lit(False)))).first()
    parallel = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-total // BLOCK), min(parallel, total // 512))
    query_blocks = max(1, -(-asking // QUERY_BLOCK))
    block, query_block = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(query_blocks))
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = rows.select("id", "x", "size", block.alias("block"), all_of(query_blocks).alias("query_block"))
    asked = (rows.where("asks").dropDuplicates(["id"])
             .select("id", "x", "size", query_block.alias("query_block"), all_of(blocks).alias("block")))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            index = VectorApproximation(candidates["id"].to_numpy(), np.stack(candidates["x"].to_numpy()))
            for query_id, x in zip(queries["id"].to_numpy(), queries["x"]):
                ids, scores = index.search(query_id, x, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    key = ["size", "query_block", "block"]
    found = held.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings most like each embedding whose id is divisible by 100."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
