"""Time-series operators: trailing-window counts, gap-filled resampling, recency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def trailing_counts(df: DataFrame, key: str, ts: str, span_us: int, name: str) -> DataFrame:
    """For every distinct row (key, ts), the number of such rows of the same key with time in (t - span, t].

    A window partitioned by key alone would put a hot key's whole history into one
    task; here time is cut into buckets one span wide, so a key's history is spread
    over as many tasks as it has buckets. A row enters its own bucket at its time and
    leaves the following one a span later, so the rows in sight are a running balance:
    all rows of the bucket before, plus those that entered, less those that left. Each
    row is added once, however many rows share its window. Repeats lie side by side in
    this order and count once, so rows are shuffled and sorted a single time.
    """
    t = F.unix_micros(F.col(ts).cast("timestamp"))
    moves = df.select(F.col(key), F.explode(F.array(F.struct(t.alias("at"), F.lit(1).alias("change")),
                                                    F.struct((t + span_us).alias("at"), F.lit(-1).alias("change")))).alias("_m"))
    moves = moves.select(key, F.col("_m.at").alias("_at"), F.col("_m.change").alias("_change"),
                         F.floor(F.col("_m.at") / F.lit(span_us)).alias("_bucket"))
    bucket = Window.partitionBy(key, "_bucket")
    in_order = bucket.orderBy("_at", "_change")
    repeated = F.lag("_at").over(in_order).eqNullSafe(F.col("_at")) & (F.lag("_change", 1, 0).over(in_order) == F.col("_change"))
    so_far = bucket.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    once = moves.withColumn("_change", F.when(repeated, 0).otherwise(F.col("_change")))
    counted = once.withColumn(name, F.sum("_change").over(so_far) + F.count_if(F.col("_change") < 0).over(bucket))
    return counted.where("_change > 0").select(key, F.timestamp_micros("_at").alias(ts), name)


def quarter_hour(ts: Column) -> Column:
    """Start of the UTC 15-minute interval holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 900) * 900)


def utc_hour(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def filled_counts(events: DataFrame, bucket: Column, step: str, name: str) -> DataFrame:
    """Counts per bucket from the first to the last bucket, empty buckets as 0.

    The grid is generated from the bucket range, so its size follows the time
    span, not the row count.
    """
    b = events.select(bucket.alias("bucket"))
    counts = b.groupBy("bucket").agg(F.count(F.lit(1)).alias(name))
    bounds = b.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias("bucket"))
    return grid.join(counts, "bucket", "left").fillna(0, [name])


def whole_days_between(start_us: Column, end_us: Column) -> Column:
    """Elapsed whole 24-hour periods from start to end, rounded down."""
    return F.floor((end_us - start_us) / F.lit(MICROS_PER_DAY)).cast("bigint")
