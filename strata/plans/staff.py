"""Staff reports: divisions and regions by kind of join, and job titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import job_dir
from strata.sources import sinks
from strata.sources.tables import read_table


def staff_division_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an inner join, a left join and a NOT IN exclusion each keep of the staff.

    All three follow from one left join, whose rows are labelled with every kind that
    keeps them. The row count of each kind is saved as the job's report.
    """
    staff, divisions, regions = (read_table(spark, data_dir, t) for t in ("staff", "staff_divisions", "staff_regions"))
    # One row per key, so that a repeated key cannot multiply staff.
    division = divisions.groupBy("department").agg(F.min("company_division").alias("company_division"), F.lit(True).alias("in_division"))
    region = regions.groupBy("region_id").agg(F.min("company_region").alias("company_region"), F.lit(True).alias("in_region"))
    kinds = F.array_compact(F.array(
        F.lit("left"),
        F.when(F.col("in_division") & F.col("in_region"), "inner"),
        F.when(F.col("department").isNotNull() & F.col("in_division").isNull(), "not_in")))
    kept = (staff.join(division, "department", "left").join(region, "region_id", "left")
            .select(F.explode(kinds).alias("join_kind"), "staff_id", "department", "company_division", "company_region"))
    key = sinks.fingerprint(staff, divisions, regions, job="staff_division_joins")
    sinks.publish(kept.groupBy("join_kind").count(), job_dir(spark, "staff_division_joins", "report"), key)
    return kept


STAFF_DIVISION_JOINS_SQL = """
WITH d AS (SELECT department, min(company_division) AS company_division FROM staff_divisions GROUP BY ALL),
r AS (SELECT region_id, min(company_region) AS company_region FROM staff_regions GROUP BY ALL)
SELECT 'inner' AS join_kind, staff_id, s.department, company_division, company_region
FROM staff s JOIN d ON s.department = d.department JOIN r ON s.region_id = r.region_id
UNION ALL
SELECT 'left', staff_id, s.department, company_division, company_region
FROM staff s LEFT JOIN d ON s.department = d.department LEFT JOIN r ON s.region_id = r.region_id
UNION ALL
SELECT 'not_in', staff_id, s.department, NULL, company_region
FROM staff s LEFT JOIN r ON s.region_id = r.region_id
WHERE s.department NOT IN (SELECT department FROM staff_divisions WHERE department IS NOT NULL)
"""


def staff_assistant_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistants' job titles, shortened for reports, and the kind of assistant."""
    word = "Assistant"
    title = F.col("job_title")
    # The character after the word goes too; the short form brings its own space.
    short = F.overlay(title, F.lit("Asst. "), F.instr(title, word), F.lit(len(word) + 1))
    kind = F.when(title.startswith(word), F.substring(title, len(word) + 1, F.length(title)))
    return (read_table(spark, data_dir, "staff").where(title.contains(word))
            .select("staff_id", "job_title", short.alias("short_title"), kind.alias("assistant_kind")))


STAFF_ASSISTANT_TITLES_SQL = """
SELECT staff_id, job_title,
  substr(job_title, 1, instr(job_title, 'Assistant') - 1) || 'Asst. '
    || substr(job_title, instr(job_title, 'Assistant') + 10) AS short_title,
  CASE WHEN starts_with(job_title, 'Assistant') THEN substr(job_title, 10) END AS assistant_kind
FROM staff WHERE contains(job_title, 'Assistant')
"""
