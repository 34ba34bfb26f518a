"""Global positions and exact quantiles without a single-partition window.

An unpartitioned window moves every row into one task. Instead the rows are
sorted by a distributed range sort, each sorted partition numbers its rows, and
per-partition counts (one row per partition, so small by construction) give
the offsets that turn local numbers into global positions.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list, name: str = "position",
                     start: int = 1) -> DataFrame:
    """Add ``name``: the row's place in ``order`` (which should be a total order)."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialize(ordered)
    ordered = (ordered.withColumn("_part", F.shiftright("_mid", 33))
               .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(start))
            .drop("_mid", "_part", "_local", "_offset"))


def running_counts(df: DataFrame, order: list, count: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``count`` over all rows that come earlier in ``order``."""
    ordered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_part").agg(F.sum(count).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier.orderBy("_part")), F.lit(0)).alias("_offset"))
    within = F.coalesce(F.sum(count).over(earlier.partitionBy("_part").orderBy("_mid")), F.lit(0))
    return (ordered.withColumn("_within", within).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_within")).drop("_mid", "_part", "_within", "_offset"))


def exact_quantiles(df: DataFrame, value: str, keys: list[str], probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles at position p (n - 1) of each group's sorted values.

    Returns one row per group and probability: keys, ``p``, ``q``. NULL values are
    left out. NULL keys form their own group. Rows are first counted per distinct
    value, then those counts are sorted and added up, so neither a large group nor a
    value that most rows share meets in one task.
    """
    # NULL-safe grouping: every key has a non-null stand-in
    stand_ins = [F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v")).alias(f"k{i}") for i, k in enumerate(keys)]
    keyed = df.where(F.col(value).isNotNull()).select(F.struct(F.lit(0).alias("all"), *stand_ins).alias("key"), F.col(value).alias("v"))
    placed = running_counts(keyed.groupBy("key", "v").agg(F.count(F.lit(1)).alias("c")), ["key", "v"], "c")
    groups = placed.groupBy("key").agg(F.min("before").alias("first"), F.sum("c").alias("n"))

    def target(p: Column) -> Column:
        at = p * (F.col("n") - 1)
        return F.struct(p.alias("p"), F.floor(at).alias("low"), F.ceil(at).alias("high"), (at - F.floor(at)).alias("part"))

    def constant(values: list, kind: str) -> Column:  # one constant, however many values
        return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")

    # a row tries only the probabilities near its own place: grid[i] of them are below i / slots
    ordered = sorted({float(p) for p in probs})
    slots = len(ordered)
    wanted, grid = constant(ordered, "double"), constant([bisect_left(ordered, i / slots) for i in range(slots + 1)] + [slots], "int")

    def holds(place: Column) -> Column:
        return (place >= F.col("begin")) & (place < F.col("begin") + F.col("c"))

    begun = placed.join(groups, "key").withColumn("begin", F.col("before") - F.col("first"))

    def slot(place: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(slots + 1), F.floor(place / F.greatest(F.col("n") - 1, F.lit(1)) * slots))).cast("int")

    skipped, tried = F.get(grid, slot(F.col("begin") - 2)), F.get(grid, slot(F.col("begin") + F.col("c") + 1 + F.col("n") / slots))
    close = F.slice(wanted, skipped + 1, tried - skipped)
    near = begun.withColumn("t", F.filter(F.transform(close, target), lambda t: holds(t["low"]) | holds(t["high"])))
    hits = near.select("key", "v", F.explode("t").alias("t"), "begin", "c")
    low, high = (F.max(F.when(holds(F.col(f"t.{side}")), F.col("v"))) for side in ("low", "high"))
    found = hits.groupBy("key", F.col("t.p").alias("p")).agg(low.alias("low"), high.alias("high"), F.max("t.part").alias("part"))
    return found.select(*[F.col(f"key.k{i}.v").alias(k) for i, k in enumerate(keys)], "p",
                        (F.col("low") + (F.col("high") - F.col("low")) * F.col("part")).alias("q"))
