"""Resampling by hashed Poisson weights and exact permutation counts.

Bootstrap replicates use independent Poisson(1) weights per row and replicate,
derived from a hash of (seed, row key, replicate), so the draw never depends on
how the rows are partitioned. Each task turns its rows into per-replicate
partial sums immediately, so the shuffle carries replicates x groups rows per
task instead of rows x replicates.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_POISSON1_CDF = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(25)])
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def _splitmix(z: np.ndarray) -> np.ndarray:
    z = z + _GOLDEN
    z = (z ^ (z >> np.uint64(30))) * _MIX1
    z = (z ^ (z >> np.uint64(27))) * _MIX2
    return z ^ (z >> np.uint64(31))


def poisson_weights(keys: np.ndarray, reps: np.ndarray, seed: int) -> np.ndarray:
    """Poisson(1) weights for every (key, replicate) pair: shape (len(keys), len(reps))."""
    with np.errstate(over="ignore"):
        k = _splitmix(keys.astype(np.uint64) ^ np.uint64(seed & 0xFFFFFFFFFFFFFFFF))
        z = _splitmix(k[:, None] + reps.astype(np.uint64)[None, :] * _GOLDEN)
    u = (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_POISSON1_CDF, u, side="right").astype(np.float64)


def bootstrap_means(df: DataFrame, value: str, key: str, group: str | None, reps: int,
                    seed: int, block: int = 512) -> DataFrame:
    """Replicate means of ``value`` per group: columns group (if any), rep, mean.

    ``key`` must identify rows (it seeds each row's weights). A replicate whose
    weights are all zero has no mean and is left out.
    """
    gcol = group or "_group"
    d = df.select(F.col(key).cast("long").alias("_key"), F.col(value).cast("double").alias("_v"),
                  (F.col(group) if group else F.lit(None).cast("string")).alias("_g"))
    cores = df.sparkSession.sparkContext.defaultParallelism
    if d.rdd.getNumPartitions() < cores:
        # each row carries reps draws of work: spread small inputs over every core
        d = d.repartition(cores, "_key")
    gtype = d.schema["_g"].dataType
    schema = T.StructType([T.StructField("_g", gtype), T.StructField("rep", T.IntegerType()),
                           T.StructField("_sw", T.DoubleType()), T.StructField("_swx", T.DoubleType())])

    def partial_sums(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            codes, uniques = pd.factorize(pdf["_g"], use_na_sentinel=False)
            keys = pdf["_key"].to_numpy(dtype=np.int64)
            x = pdf["_v"].to_numpy(dtype=np.float64)
            onehot = np.zeros((len(uniques), len(pdf)))
            onehot[codes, np.arange(len(pdf))] = 1.0
            for start in range(0, reps, block):
                r = np.arange(start, min(reps, start + block))
                w = poisson_weights(keys, r, seed)
                sw = onehot @ w
                swx = onehot @ (w * x[:, None])
                g = np.repeat(np.asarray(uniques, dtype=object), len(r))
                yield pd.DataFrame({"_g": g, "rep": np.tile(r, len(uniques)).astype(np.int32),
                                    "_sw": sw.ravel(), "_swx": swx.ravel()})

    sums = d.mapInPandas(partial_sums, schema).groupBy("_g", "rep").agg(
        F.sum("_sw").alias("_sw"), F.sum("_swx").alias("_swx"))
    out = sums.where(F.col("_sw") > 0).select(
        F.col("_g").alias(gcol), "rep", (F.col("_swx") / F.col("_sw")).alias("mean"))
    return out if group else out.drop(gcol)


Statistic = Callable[[np.ndarray, np.ndarray], float]


def weighted_quantile(q: float) -> Statistic:
    """The ``q``-quantile, linear between neighbours, of values that occur ``counts`` times each."""
    def of(values: np.ndarray, counts: np.ndarray) -> float:
        last = np.cumsum(counts)
        place = q * (last[-1] - 1)
        low, high = values[np.searchsorted(last, [math.floor(place), math.ceil(place)], side="right")]
        return float(low + (high - low) * (place - math.floor(place)))

    return of


def bootstrap_statistics(df: DataFrame, value: str, group: str, statistics: dict[str, Statistic], reps: int,
                         seed: int, low: float = 0.025, high: float = 0.975, block: int = 100) -> DataFrame:
    """Percentile intervals of any statistic per group: group, statistic, n, estimate, ci_low, ci_high.

    A statistic gets a sample as its distinct values in rising order and how often
    each occurs. So a group is first reduced to that table, and a resample is one
    draw of new counts; blocks of replicates share the table and run as separate
    tasks. The table must fit one task: right for measurements of fixed precision,
    whose distinct values do not grow with the rows. Null values and NaN are left out.
    A replicate's draw follows from the seed, the group and its block alone.
    """
    clean = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    counted = clean.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    tables = counted.groupBy("g").agg(F.array_sort(F.collect_list(F.struct("v", "c"))).alias("t"))
    blocks = tables.select("g", F.col("t.v").alias("values"), F.col("t.c").alias("counts"),
                           F.explode(F.sequence(F.lit(-1), F.lit(math.ceil(reps / block) - 1))).alias("block"))
    spread = blocks.repartition(max(df.sparkSession.sparkContext.defaultParallelism, 1), "g", "block")

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                values, counts = np.asarray(row.values), np.asarray(row.counts)
                size, samples = counts.sum(), [counts]
                if row.block >= 0:  # block -1 is the group itself
                    draw = np.random.default_rng([seed, zlib.crc32(str(row.g).encode()), row.block])
                    samples = draw.multinomial(size, counts / size, min(block, reps - row.block * block))
                for name, statistic in statistics.items():
                    found = [float(statistic(values[s > 0], s[s > 0])) for s in samples]
                    yield pd.DataFrame({"g": [row.g] * len(found), "statistic": name, "n": size, "drawn": row.block >= 0, "x": found})

    kind = clean.schema["g"].dataType.simpleString()
    found = spread.mapInPandas(replicate, f"g {kind}, statistic string, n long, drawn boolean, x double")
    drawn = F.when(F.col("drawn"), F.col("x"))
    # reps values a group and statistic: bounded by the replicate count, not by the data
    return found.groupBy(F.col("g").alias(group), "statistic").agg(
        F.max("n").alias("n"), F.max(F.when(~F.col("drawn"), F.col("x"))).alias("estimate"),
        F.percentile(drawn, low).alias("ci_low"), F.percentile(drawn, high).alias("ci_high"))


def hypergeometric_table(good: int, bad: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of a hypergeometric variable and their cumulative probabilities, for counts of any size.

    Neighbouring probabilities have a simple ratio, so their logarithms add up from
    the centre outwards. Values over 12 standard deviations away are left out: their
    joint probability is below what a double can hold beside 1.
    """
    total = good + bad
    centre = sample * good / max(total, 1)
    spread = np.sqrt(centre * (bad / max(total, 1)) * (total - sample) / max(total - 1, 1))
    low = max(0, sample - bad, int(centre - 12 * spread) - 30)
    high = min(good, sample, int(centre + 12 * spread) + 30)
    k = np.arange(low, high, dtype=np.float64)
    ratio = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(ratio)])
    weight = np.exp(weight - weight.max())
    return np.arange(low, high + 1), np.cumsum(weight) / weight.sum()


def hypergeometric_draws(reps_df: DataFrame, rep: str, good, bad, sample, seed: int) -> DataFrame:
    """Add ``drawn``: a hypergeometric draw per replicate, seeded by (seed, replicate).

    When a binary outcome is permuted between two groups of fixed sizes, the
    number of positive rows landing in the first group is hypergeometric, so a
    permutation replicate of the difference in shares needs only this count.
    """
    @F.pandas_udf(T.LongType())
    def draw(r: pd.Series, g: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        out = np.empty(len(r), dtype=np.int64)
        u = np.array([np.random.default_rng([seed & 0xFFFFFFFF, int(i)]).random() for i in r])
        cases = pd.Series(range(len(r))).groupby([g.to_numpy(), b.to_numpy(), n.to_numpy()])
        for (good_n, bad_n, sample_n), rows in cases:
            values, below = hypergeometric_table(int(good_n), int(bad_n), int(sample_n))
            out[rows] = values[np.minimum(np.searchsorted(below, u[rows], side="right"), len(values) - 1)]
        return pd.Series(out)

    return reps_df.withColumn("drawn", draw(F.col(rep), good, bad, sample))
