"""Committed tables: outputs that survive restarts without loss or duplication.

A job writes each output into a fresh attempt folder and then appends a one-row
commit record naming it. Readers follow the commit records only, so a stopped
attempt is never read. The commit key is a fingerprint of the job's inputs and
parameters: running the same job again on the same inputs finds the commit and
reuses it, and resuming after a stop writes a new attempt. Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def fingerprint(*tables: DataFrame, **params) -> str:
    """Identify a job run by the files of all its input tables (path, size, time) and its parameters."""
    parts = [json.dumps(params, sort_keys=True, default=str)]
    for df in tables:
        # Spark lists the files in parallel and adds up their hashes; no content is read.
        files = df.sparkSession.read.format("binaryFile").load(df.inputFiles())
        total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
        parts.append(str(tuple(files.agg(F.count(F.lit(1)), total).first())))
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:20]


def committed_path(spark: SparkSession, root: str, key: str) -> str | None:
    """The committed attempt for ``key`` under ``root``, if any."""
    commits = f"{root}/_commits"
    if not path_exists(spark, commits):
        return None
    rows = (spark.read.schema("key string, path string, committed_at double").json(commits)
            .where(f"key = '{key}'").orderBy("committed_at").collect())
    return rows[0]["path"] if rows else None


def publish(df: DataFrame, root: str, key: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the committed table for ``key`` unless one exists; return its path."""
    spark = df.sparkSession
    existing = committed_path(spark, root, key)
    if existing:
        return existing
    attempt = f"{root}/data/key={key}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    record = spark.createDataFrame([(key, attempt, time.time())],
                                   "key string, path string, committed_at double")
    record.coalesce(1).write.mode("append").json(f"{root}/_commits")
    return committed_path(spark, root, key)


def read_committed(spark: SparkSession, root: str, key: str) -> DataFrame:
    path = committed_path(spark, root, key)
    if path is None:
        raise FileNotFoundError(f"no committed table for {key} under {root}")
    return spark.read.option("basePath", path).parquet(path)


def commit_record(spark: SparkSession, root: str, key: str, path: str) -> None:
    record = spark.createDataFrame([(key, path, time.time())],
                                   "key string, path string, committed_at double")
    record.coalesce(1).write.mode("append").json(f"{root}/_commits")


def publish_model(model, root: str, key: str, spark: SparkSession) -> str:
    """Save a fitted ML model into a fresh folder and commit it under ``key``."""
    existing = committed_path(spark, root, key)
    if existing:
        return existing
    path = f"{root}/models/key={key}/attempt={uuid.uuid4().hex}"
    model.write().save(path)
    commit_record(spark, root, key, path)
    return committed_path(spark, root, key)
