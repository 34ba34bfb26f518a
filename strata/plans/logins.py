"""Ride-hailing logins: typed ingest, 15-minute demand and the daily cycle."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.timeseries import filled_counts, quarter_hour, utc_date, utc_hour
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import job_dir

LOGIN_LAYOUT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_login_time(text: Column) -> Column:
    """The UTC instant of text exactly in the form yyyy-MM-dd HH:mm:ss, else NULL.

    The layout is checked by pattern first; the parse then carries an explicit
    +0000 offset, so the instant does not depend on the session time zone, and
    impossible dates or times parse to NULL.
    """
    utc = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(text.rlike(LOGIN_LAYOUT), utc)


def valid_logins(logins: DataFrame) -> DataFrame:
    parsed = logins.select(parse_login_time(F.col("login_time")).alias("login_ts"))
    return parsed.where(F.col("login_ts").isNotNull())


def logins_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed login table partitioned by UTC date; unparseable rows kept raw in quarantine."""
    logins = read_table(spark, data_dir, "logins")
    parsed = logins.select("login_time", parse_login_time(F.col("login_time")).alias("login_ts"))
    typed = (parsed.where(F.col("login_ts").isNotNull())
             .select("login_ts", utc_date(F.col("login_ts")).alias("login_date"))
             .hint("rebalance", "login_date"))
    quarantine = parsed.where(F.col("login_ts").isNull()).select("login_time")
    key = sinks.fingerprint(logins, job="logins_ingest")
    root = job_dir(spark, "logins_ingest")
    sinks.publish(quarantine, f"{root}/quarantine", key)
    sinks.publish(typed, f"{root}/typed", key, partition_by=["login_date"])
    out = sinks.read_committed(spark, f"{root}/typed", key)
    return out.select(F.col("login_ts").cast("timestamp"), F.col("login_date").cast("date"))


LOGINS_INGEST_SQL = r"""
WITH v AS (SELECT try_strptime(login_time, '%Y-%m-%d %H:%M:%S') AS ts FROM logins
           WHERE regexp_full_match(login_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'))
SELECT ts AS login_ts, CAST(ts AS DATE) AS login_date FROM v WHERE ts IS NOT NULL
"""


def login_counts_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins per 15-minute interval over the whole span, empty intervals as 0."""
    v = valid_logins(read_table(spark, data_dir, "logins"))
    out = filled_counts(v, quarter_hour(F.col("login_ts")), "15 MINUTES", "logins")
    return out.select(F.col("bucket").alias("bucket_start"), "logins")


LOGIN_COUNTS_15MIN_SQL = r"""
WITH v AS (SELECT try_strptime(login_time, '%Y-%m-%d %H:%M:%S') AS ts FROM logins
           WHERE regexp_full_match(login_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
b AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS bucket FROM v WHERE ts IS NOT NULL),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY bucket),
g AS (SELECT unnest(generate_series((SELECT min(bucket) FROM b), (SELECT max(bucket) FROM b),
                                    INTERVAL 15 MINUTE)) AS bucket)
SELECT g.bucket AS bucket_start, coalesce(c.n, 0) AS logins FROM g LEFT JOIN c ON g.bucket = c.bucket
"""


def login_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of daily mean hourly login counts (empty hours count 0)."""
    v = valid_logins(read_table(spark, data_dir, "logins"))
    hourly = filled_counts(v, utc_hour(F.col("login_ts")), "1 HOUR", "logins")
    daily = hourly.groupBy(utc_date(F.col("bucket")).alias("day")).agg(
        F.avg("logins").alias("daily_mean"))
    return daily.groupBy(F.last_day("day").alias("month_end")).agg(
        F.avg("daily_mean").alias("mean_hourly_logins"))


LOGIN_DAILY_CYCLE_SQL = r"""
WITH v AS (SELECT try_strptime(login_time, '%Y-%m-%d %H:%M:%S') AS ts FROM logins
           WHERE regexp_full_match(login_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
h AS (SELECT date_trunc('hour', ts) AS hr FROM v WHERE ts IS NOT NULL),
c AS (SELECT hr, count(*) AS n FROM h GROUP BY hr),
g AS (SELECT unnest(generate_series((SELECT min(hr) FROM h), (SELECT max(hr) FROM h), INTERVAL 1 HOUR)) AS hr),
f AS (SELECT g.hr, coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON g.hr = c.hr),
d AS (SELECT CAST(hr AS DATE) AS day, avg(n) AS m FROM f GROUP BY 1)
SELECT last_day(day) AS month_end, avg(m) AS mean_hourly_logins FROM d GROUP BY 1
"""


def logins_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw login rows the typed ingest rejected (NULL, empty, impossible or other layouts)."""
    logins_ingest(spark, data_dir)
    key = sinks.fingerprint(read_table(spark, data_dir, "logins"), job="logins_ingest")
    return sinks.read_committed(spark, f"{job_dir(spark, 'logins_ingest')}/quarantine", key).select("login_time")


def login_week_comparison(spark: SparkSession, data_dir: str, first_a: date = date(2026, 1, 12),
                          first_b: date = date(2026, 4, 6), days: int = 8) -> DataFrame:
    """Logins per quarter hour in two periods of equal length, side by side; end days are included."""
    slot_seconds = 900
    slots = days * 86_400 // slot_seconds
    start_a, start_b = (int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp()) for d in (first_a, first_b))
    at = F.col("login_ts")

    def within(start: int) -> Column:
        return (at >= F.timestamp_seconds(F.lit(start))) & (at < F.timestamp_seconds(F.lit(start + days * 86_400)))

    def slot(start: int) -> Column:
        return F.when(within(start), F.floor((F.unix_seconds(at) - start) / slot_seconds))

    # A login counts in each period that holds it, as the periods may overlap.
    places = F.array(F.struct(slot(start_a).alias("id"), F.lit("a").alias("period")),
                     F.struct(slot(start_b).alias("id"), F.lit("b").alias("period")))
    counts = (valid_logins(read_table(spark, data_dir, "logins")).where(within(start_a) | within(start_b))
              .select(F.inline(places)).where("id is not null").groupBy("id")
              .agg(F.count_if(F.col("period") == "a").alias("a"), F.count_if(F.col("period") == "b").alias("b")))
    a, b = F.coalesce("a", F.lit(0)), F.coalesce("b", F.lit(0))
    return spark.range(slots).join(counts, "id", "left").select(
        F.col("id").cast("int").alias("slot"),
        F.timestamp_seconds(F.col("id") * slot_seconds + start_a).alias("start_a"), a.alias("logins_a"),
        F.timestamp_seconds(F.col("id") * slot_seconds + start_b).alias("start_b"), b.alias("logins_b"),
        (b - a).alias("change"))


LOGIN_WEEK_COMPARISON_SQL = r"""
WITH v AS (SELECT try_strptime(login_time, '%Y-%m-%d %H:%M:%S') AS ts FROM logins
           WHERE regexp_full_match(login_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
c AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS start, count(*) AS n FROM v WHERE ts IS NOT NULL GROUP BY ALL),
s AS (SELECT i::INT AS slot, TIMESTAMP '2026-01-12' + i * INTERVAL 15 MINUTE AS start_a,
        TIMESTAMP '2026-04-06' + i * INTERVAL 15 MINUTE AS start_b FROM range(768) t(i))
SELECT slot, start_a, coalesce(a.n, 0) AS logins_a, start_b, coalesce(b.n, 0) AS logins_b,
  coalesce(b.n, 0) - coalesce(a.n, 0) AS change
FROM s LEFT JOIN c a ON a.start = start_a LEFT JOIN c b ON b.start = start_b
"""
