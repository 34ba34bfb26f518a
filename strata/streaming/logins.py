"""Continuous 15-minute login counts from the login stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.logins import parse_login_time
from strata.sources.tables import stream_table
from strata.streaming.runner import FILES_PER_BATCH, read_batches, run_to_end, stream_dir


def login_stream_15min(spark: SparkSession, data_dir: str, lateness: str = "1 day",
                       files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """15-minute login counts maintained by a watermarked streaming aggregation.

    Rows up to ``lateness`` behind the latest event time still update their
    interval; older intervals are finalised and their state dropped. Each
    micro-batch emits the new counts of the intervals it touched. A later run goes on
    with the files that were added since.
    """
    root = stream_dir(spark, "login_stream_15min", data_dir, "logins", lateness=lateness)
    stream = stream_table(spark, data_dir, "logins", files_per_trigger)
    parsed = (stream.select(parse_login_time(F.col("login_time")).alias("login_ts"))
              .where(F.col("login_ts").isNotNull()))
    counts = (parsed.withWatermark("login_ts", lateness)
              .groupBy(F.window("login_ts", "15 minutes").alias("w"))
              .agg(F.count(F.lit(1)).alias("logins"))
              .select(F.col("w.start").alias("bucket_start"), "logins"))
    run_to_end(counts, f"{root}/updates", f"{root}/checkpoint")
    updates = read_batches(spark, f"{root}/updates", "bucket_start timestamp, logins bigint")
    return updates.groupBy("bucket_start").agg(F.max_by("logins", "batch_id").alias("logins"))
