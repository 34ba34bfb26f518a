"""Nested development-project documents: flattened themes and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import job_dir


def _entries(projects: DataFrame) -> DataFrame:
    entries = projects.select(
        "project_id", "countryshortname", "approvalfy",
        F.posexplode("mjtheme_namecode").alias("_pos", "_e"))
    entries = entries.select(
        "project_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e.code").alias("code"),
        F.nullif(F.trim(F.col("_e.name")), F.lit("")).alias("_name"),
        "countryshortname", "approvalfy")
    return entries


def canonical_names(entries: DataFrame) -> DataFrame:
    """Per code: its most frequent non-empty trimmed name, ties to the smallest text."""
    named = entries.where(F.col("_name").isNotNull()).groupBy("code", "_name").agg(
        F.count(F.lit(1)).alias("_n"))
    return named.groupBy("code").agg(
        F.min_by("_name", F.struct((-F.col("_n")).alias("n"), F.col("_name").alias("t")))
        .alias("_canonical"))


def themes_from(projects: DataFrame) -> DataFrame:
    entries = _entries(projects)
    out = entries.join(canonical_names(entries), "code", "left")
    return out.select("project_id", "position", "code",
                      F.coalesce("_name", "_canonical").alias("name"),
                      "countryshortname", "approvalfy")


def project_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per project and major-theme entry, blank names filled from the same code."""
    projects = read_table(spark, data_dir, "projects")
    themes = themes_from(projects)
    key = sinks.fingerprint(projects, job="project_themes")
    root = job_dir(spark, "project_themes")
    sinks.publish(themes, f"{root}/themes", key)
    return sinks.read_committed(spark, f"{root}/themes", key).select(
        "project_id", "position", "code", "name", "countryshortname", "approvalfy")


PROJECT_THEMES_SQL = """
WITH e AS (SELECT project_id, countryshortname, approvalfy, t.pos AS position, t.e.code AS code,
                  nullif(trim(t.e.name), '') AS nm
           FROM projects, LATERAL (SELECT unnest(mjtheme_namecode) AS e,
                                          generate_subscripts(mjtheme_namecode, 1) AS pos) t),
c AS (SELECT code, nm, count(*) AS n FROM e WHERE nm IS NOT NULL GROUP BY 1, 2),
k AS (SELECT code, arg_min(nm, (-n, nm)) AS canon FROM c GROUP BY code)
SELECT project_id, CAST(position AS INTEGER) AS position, e.code, coalesce(nm, canon) AS name,
       countryshortname, approvalfy
FROM e LEFT JOIN k ON e.code = k.code
"""


def project_top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten countries with the most projects, with their total amounts."""
    projects = read_table(spark, data_dir, "projects")
    per_country = projects.groupBy("countryshortname").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("totalamt").alias("total_amount"))
    top = per_country.orderBy(F.col("projects").desc(), F.col("countryshortname").asc()).limit(k)
    w = Window.orderBy(F.col("projects").desc(), F.col("countryshortname").asc())
    return top.select(F.row_number().over(w).alias("rank"), "countryshortname", "projects",
                      "total_amount")


PROJECT_TOP_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, countryshortname) AS INTEGER) AS rank,
  countryshortname, count(*) AS projects, sum(totalamt) AS total_amount
FROM projects GROUP BY countryshortname ORDER BY projects DESC, countryshortname LIMIT 10
"""


def project_top_themes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent major themes after filling blank names."""
    entries = _entries(read_table(spark, data_dir, "projects"))
    per_code = entries.groupBy("code").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("project_id").alias("projects"))
    per_code = per_code.join(canonical_names(entries), "code", "left").withColumnRenamed("_canonical", "name")
    top = per_code.orderBy(F.col("entries").desc(), F.col("code").asc()).limit(k)
    w = Window.orderBy(F.col("entries").desc(), F.col("code").asc())
    return top.select(F.row_number().over(w).alias("rank"), "code", "name", "entries", "projects")


PROJECT_TOP_THEMES_SQL = """
WITH e AS (SELECT project_id, t.code AS code, nullif(trim(t.name), '') AS nm
           FROM projects, unnest(mjtheme_namecode) AS u(t)),
c AS (SELECT code, nm, count(*) AS n FROM e WHERE nm IS NOT NULL GROUP BY 1, 2),
k AS (SELECT code, arg_min(nm, (-n, nm)) AS canon FROM c GROUP BY code),
p AS (SELECT code, count(*) AS entries, count(DISTINCT project_id) AS projects FROM e GROUP BY code)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, p.code) AS INTEGER) AS rank, p.code, k.canon AS name,
  entries, projects
FROM p LEFT JOIN k ON p.code = k.code ORDER BY entries DESC, p.code LIMIT 10
"""
