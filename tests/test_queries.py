"""Queries against DuckDB over the same Parquet tables, and laws of the result tables."""

import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import engagement, logins, music, projects, staff, star, survey

ORACLES = [
    (star.region_nation_rollup, star.REGION_NATION_ROLLUP_SQL),
    (star.orders_status_priority_cube, star.ORDERS_STATUS_PRIORITY_CUBE_SQL),
    (star.part_revenue_star, star.PART_REVENUE_STAR_SQL),
    (star.orders_at_extremes, star.ORDERS_AT_EXTREMES_SQL),
    (star.customer_window_report, star.CUSTOMER_WINDOW_REPORT_SQL),
    (star.segment_balance_stats, star.SEGMENT_BALANCE_STATS_SQL),
    (star.part_text_formatting, star.PART_TEXT_FORMATTING_SQL),
    (star.order_activity_labels, star.ORDER_ACTIVITY_LABELS_SQL),
    (star.order_price_describe, star.ORDER_PRICE_DESCRIBE_SQL),
    (star.balance_number_formatting, star.BALANCE_NUMBER_FORMATTING_SQL),
    (star.order_price_histogram, star.ORDER_PRICE_HISTOGRAM_SQL),
    (star.lineitem_quantity_price_grid, star.LINEITEM_QUANTITY_PRICE_GRID_SQL),
    (star.order_price_trimmed_bins, star.ORDER_PRICE_TRIMMED_BINS_SQL),
    (music.track_genre_lookup, music.TRACK_GENRE_LOOKUP_SQL),
    (engagement.adoption_labels, engagement.ADOPTION_LABELS_SQL),
    (engagement.adoption_features, engagement.ADOPTION_FEATURES_SQL),
    (logins.login_counts_15min, logins.LOGIN_COUNTS_15MIN_SQL),
    (music.track_ingest, music.TRACK_INGEST_SQL),
    (logins.logins_ingest, logins.LOGINS_INGEST_SQL),
    (logins.login_daily_cycle, logins.LOGIN_DAILY_CYCLE_SQL),
    (engagement.engagement_ingest, engagement.ENGAGEMENT_INGEST_SQL),
    (engagement.engagement_rolling_7d, engagement.ENGAGEMENT_ROLLING_7D_SQL),
    (engagement.adoption_rate_by_source, engagement.ADOPTION_RATE_BY_SOURCE_SQL),
    (music.spectrogram_fixed_length, music.SPECTROGRAM_FIXED_LENGTH_SQL),
    (music.spectrogram_log_power, music.SPECTROGRAM_LOG_POWER_SQL),
    (survey.survey_trend_line, survey.SURVEY_TREND_LINE_SQL),
    (projects.project_themes, projects.PROJECT_THEMES_SQL),
    (projects.project_top_countries, projects.PROJECT_TOP_COUNTRIES_SQL),
    (music.genre_counts, music.GENRE_COUNTS_SQL),
    (music.track_genre_indicators, music.TRACK_GENRE_INDICATORS_SQL),
    (music.genre_cooccurrence, music.GENRE_COOCCURRENCE_SQL),
    (projects.project_top_themes, projects.PROJECT_TOP_THEMES_SQL),
    (survey.survey_weighted_summary, survey.SURVEY_WEIGHTED_SUMMARY_SQL),
    (survey.survey_box_stats, survey.SURVEY_BOX_STATS_SQL),
    (survey.survey_median_baseline, survey.SURVEY_MEDIAN_BASELINE_SQL),
    (survey.survey_imputation_audit, survey.SURVEY_IMPUTATION_AUDIT_SQL),
    (survey.survey_weighted_density, survey.SURVEY_WEIGHTED_DENSITY_SQL),
    (staff.staff_division_joins, staff.STAFF_DIVISION_JOINS_SQL),
    (staff.staff_assistant_titles, staff.STAFF_ASSISTANT_TITLES_SQL),
    (star.brand_revenue_by_customer_class, star.BRAND_REVENUE_BY_CUSTOMER_CLASS_SQL),
    (logins.login_week_comparison, logins.LOGIN_WEEK_COMPARISON_SQL),
    (engagement.user_reference_audit, engagement.USER_REFERENCE_AUDIT_SQL),
    (engagement.signup_cohort_retention, engagement.SIGNUP_COHORT_RETENTION_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "as_tuple"):
        return float(f"{float(v):.9g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_duckdb(spark, data_root, which, job, sql):
    folder = os.path.join(data_root, which)
    got = _rows(job(spark, folder).collect())
    want = _rows(_duck(folder).execute(sql).fetchall())
    assert got == want


def test_login_stream_equals_batch(spark, tiny):
    from strata.streaming.logins import login_stream_15min
    stream = login_stream_15min(spark, tiny)
    batch = logins.login_counts_15min(spark, tiny).where("logins > 0")
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_ingest_laws_and_reruns(spark, odd):
    clean = engagement.engagement_ingest(spark, odd)
    again = engagement.engagement_ingest(spark, odd)
    assert clean.count() == again.count() == clean.distinct().count()
    quarantined = engagement.engagement_quarantine(spark, odd)
    raw = spark.read.parquet(f"{odd}/engagement.parquet").distinct().count()
    assert clean.count() + quarantined.count() == raw
    typed = logins.logins_ingest(spark, odd)
    assert typed.where(F.col("login_ts").isNull()).count() == 0


def test_histogram_and_trimmed_bins_laws(spark, odd):
    h = star.order_price_histogram(spark, odd).orderBy("bin").collect()
    n = spark.read.parquet(f"{odd}/orders.parquet").where("o_totalprice IS NOT NULL").count()
    assert h[-1]["cumulative"] == n and [r["bin"] for r in h] == list(range(1, len(h) + 1))
    bins = star.order_price_trimmed_bins(spark, odd).collect()
    assert all(1 <= r["bin"] <= 11 for r in bins)


def test_quarantines_complete_the_typed_tables(spark, odd):
    typed = logins.logins_ingest(spark, odd).count()
    rejected = logins.logins_quarantine(spark, odd).count()
    assert typed + rejected == spark.read.parquet(f"{odd}/logins.parquet").count()
    tracks = music.track_ingest(spark, odd).count() + music.track_quarantine(spark, odd).count()
    assert tracks == spark.read.parquet(f"{odd}/tracks.parquet").count()
    kept = music.spectrogram_fixed_length(spark, odd).count() + music.spectrogram_rejects(spark, odd).count()
    assert kept == spark.read.parquet(f"{odd}/spectrograms.parquet").count()
