"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is
reduced to one row per digest, the digests that the index lacks are found by a
sort-merge anti-join that does not move the index, and those are appended.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import job_dir, materialize
from strata.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256))


def open_index(spark: SparkSession, folder: str, buckets: int) -> str:
    """Name of the index table stored in ``folder``, registered with this session on first use."""
    name = f"digest_index_{zlib.crc32(folder.encode()):08x}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return name


def deduplicate(docs: DataFrame, index_folder: str, id_col: str = "doc_id", text: str = "text",
                buckets: int = 64) -> DataFrame:
    """One row per input row: (id, keep_id, group_size, kept, digest).

    A text that the index already holds keeps the id recorded there. Among equal
    new texts the largest id stays; ids that are null lose to any other, and a
    group with null ids only keeps none. ``group_size`` counts the equal rows of
    this batch. Rows that repeat an id and its text are all marked like it.
    Further columns are ignored; an empty batch changes nothing.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text)).alias("digest")))
    groups = materialize(rows.groupBy("digest").agg(F.max("id").alias("new_id"), F.count(F.lit(1)).alias("group_size")))
    index = open_index(spark, index_folder, buckets)
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    (fresh.select("digest", F.col("new_id").alias("keep_id")).repartition(buckets, "digest")
     .write.insertInto(index))

    # Written out, so that the join below has an exchange on both sides and a text
    # held by a third of all rows can be split over many tasks.
    verdict = materialize(groups.join(spark.table(index).hint("merge"), "digest")
                          .select("digest", "keep_id", "group_size"))
    return rows.join(verdict, "digest").select(
        "id", "keep_id", "group_size", F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"), "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which of its exact copies stays, with an index that starts empty."""
    docs = read_table(spark, data_dir, "documents")
    found = deduplicate(docs, job_dir(spark, "digest_index", uuid.uuid4().hex))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
