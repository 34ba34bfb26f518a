"""Secret scanning over a ledger of content-addressed text versions.

Every version of every file is a blob named by the SHA-256 of its text. The
ledger records which rule versions have scanned which blobs and what they found.
A run scans only pairs of blob and rule version that the ledger lacks, each blob
once however many paths hold it, and joins the findings back to all paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import SPAN, Rule, count_kind, spans_of, written
from strata.session import job_dir, materialize
from strata.sources.sinks import path_exists
from strata.sources.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _long_value(hit: Column) -> Column:
    return F.length(F.regexp_extract(hit, ASSIGNED, 1)) >= 12


# Values assigned to a secret's name, cloud access keys, and long hexadecimal runs.
BASE_RULES = [
    Rule("assign", ASSIGNED, valid=_long_value),
    Rule("access", r"AKIA[A-Z0-9]{14,}", marker="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
]
RULES = BASE_RULES + [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", marker="PRIVATE KEY-----"),
]
LEDGER_SCHEMA = f"blob binary, scanned array<string>, found array<{SPAN}>"


def _mark(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", text: str = "text",
                  rules: list[Rule] | None = None) -> DataFrame:
    """Findings of every row of ``versions``: (path, blob, spans), one row per input row.

    ``ledger`` is a folder that grows from run to run. A null text counts as
    empty. Rows with equal paths are separate versions; a null path keeps its
    row. Further columns of ``versions`` are ignored. An empty input gives an
    empty result and leaves the ledger as it was.
    """
    rules = RULES if rules is None else rules
    spark = versions.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    texts = versions.select(F.col(path).alias("path"), body.alias("body"), F.unhex(F.sha2(body, 256)).alias("blob"))
    held = materialize(texts.select("path", "blob"))
    blobs = held.groupBy("blob").agg(F.min("path").alias("path"))

    marks = F.array(*[F.struct(F.lit(_mark(r)).alias("mark"), F.lit(r.kind).alias("kind")) for r in rules])
    pairs = blobs.select("path", "blob", F.inline(marks))
    if path_exists(spark, ledger):
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        pairs = pairs.join(known.select("blob", F.explode("scanned").alias("mark")), ["blob", "mark"], "left_anti")
    unseen = pairs.groupBy("blob", "path").agg(F.collect_list("kind").alias("due"), F.collect_list("mark").alias("scanned"))

    same_row = (texts["blob"] == unseen["blob"]) & texts["path"].eqNullSafe(unseen["path"])
    scanned = texts.join(unseen, same_row).select(
        texts["blob"], "scanned", spans_of(F.col("body"), rules, due=F.col("due")).alias("found"))
    scanned.write.mode("append").parquet(ledger)

    return (held.join(_findings(spark, ledger, rules), "blob", "left")
            .select("path", "blob", F.coalesce("spans", F.expr(f"cast(array() as array<{SPAN}>)")).alias("spans")))


def _findings(spark: SparkSession, ledger: str, rules: list[Rule]) -> DataFrame:
    """What the current version of each rule found, one row per blob with findings."""
    current = F.filter("scanned", lambda m: m.isin(*[_mark(r) for r in rules]))
    kinds = F.transform(current, lambda m: F.substring_index(m, "@", 1))
    rows = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.size("found") > 0)
            .withColumn("kinds", kinds)
            .select("blob", F.filter("found", lambda s: F.array_contains(F.col("kinds"), s["kind"])).alias("found")))
    return rows.groupBy("blob").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per base rule, a digest of the base spans and all spans.

    Uses a ledger of its own, so all texts are new to it and all are scanned.
    """
    docs = read_table(spark, data_dir, "documents")
    found = scan_versions(docs, job_dir(spark, "secret_ledger", uuid.uuid4().hex), path="doc_id")
    base = [r.kind for r in BASE_RULES]
    return found.select(
        F.col("path").alias("doc_id"), *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in base],
        F.sha2(written(F.col("spans"), base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
