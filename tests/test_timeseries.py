import datetime as dt
import re

from pyspark.sql import functions as F

from strata.operators.timeseries import MICROS_PER_DAY, trailing_counts
from strata.plans.engagement import adoption_labels_from, checked_visits, signup_cohort_retention, visits
from strata.sources.tables import read_table


def _brute(rows, span_days=7):
    out = {}
    for u, t in rows:
        out[(u, t)] = sum(1 for u2, t2 in rows if u2 == u and t - dt.timedelta(days=span_days) < t2 <= t)
    return out


def test_trailing_counts_match_brute_force_at_window_edges(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(1, t0), (1, t0 + dt.timedelta(days=7)),  # exactly seven days later: outside
            (1, t0 + dt.timedelta(days=7, seconds=-1)), (1, t0 + dt.timedelta(days=13)),
            (1, t0 + dt.timedelta(days=14)), (2, t0), (2, t0 + dt.timedelta(days=3)),
            (2, t0 + dt.timedelta(days=400)), (3, t0 + dt.timedelta(days=6, hours=23))]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp")
    got = {(r["user_id"], r["ts"]): r["c"] for r in
           trailing_counts(df, "user_id", "ts", 7 * MICROS_PER_DAY, "c").collect()}
    assert got == _brute(rows)


def test_trailing_counts_of_a_crowded_window_take_one_pass(spark):
    n = 300_000  # one made-up user with all visits within an hour: each sees all before it, 45 billion pairs
    df = spark.range(n).select(F.lit(1).alias("user_id"), F.timestamp_micros(F.col("id") * 10_000 + 1_750_000_000_000_000).alias("ts"), "id")
    counted = trailing_counts(df, "user_id", "ts", 7 * MICROS_PER_DAY, "c")
    assert counted.agg(F.min("c"), F.max("c"), F.sum("c")).first() == (1, n, n * (n + 1) // 2)


def test_trailing_counts_shuffle_once_and_count_repeats_once(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(1, t0), (1, t0 + dt.timedelta(days=7)), (1, t0 + dt.timedelta(days=8)), (2, t0)]
    df = spark.createDataFrame(rows * 3, "user_id long, ts timestamp").repartition(5)
    counted = trailing_counts(df, "user_id", "ts", 7 * MICROS_PER_DAY, "c")
    got = [(r["user_id"], r["ts"], r["c"]) for r in counted.collect()]
    assert sorted(got) == sorted((*row, n) for row, n in _brute(rows).items())
    plan = counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate" not in plan


def test_adoption_labels_count_repeats_once_and_ignore_null_visits(spark):
    t0 = dt.datetime(2025, 3, 1)
    accounts = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    eng = spark.createDataFrame(
        [(t0, 1, 1), (t0, 1, 1), (t0 + dt.timedelta(days=1), 1, 1), (t0 + dt.timedelta(days=2), 1, None),
         (t0, 2, 1), (t0 + dt.timedelta(days=1), 2, 1), (t0 + dt.timedelta(days=2), 2, 1),
         (t0, 9, 1), (t0, 9, 1), (t0, 9, 1)],
        "time_stamp timestamp, user_id long, visited int")
    got = {r["user_id"]: (r["adopted"], r["n_visits"], r["max_visits_7d"])
           for r in adoption_labels_from(accounts, eng).collect()}
    assert got == {1: (0, 2, 2), 2: (1, 3, 3), 3: (0, 0, 0)}
    assert visits(eng).count() == 6


def _saved_visits(spark, folder):
    """Made-up visits: user 1 signed up in mid-January and came before that, twice at once in February, and in March."""
    days = [dt.datetime(2025, 1, 3), dt.datetime(2025, 2, 5), dt.datetime(2025, 2, 5), dt.datetime(2025, 3, 9)]
    rows = [(day, 1, 1) for day in days] + [(days[1], 1, None), (days[1], 1, 0), (days[3], 7, 1), (days[3], 7, 1)]
    spark.createDataFrame(rows, "time_stamp timestamp, user_id long, visited int").write.parquet(f"{folder}/engagement.parquet")
    spark.createDataFrame([(1, dt.datetime(2025, 1, 15))], "user_id long, creation_time timestamp").write.parquet(f"{folder}/accounts.parquet")


def _summed_up_before_any_join(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.search(r"Aggregate [^\n]*\n([^\n]*(Project|Filter) [^\n]*\n)*[^\n]*Relation \[time_stamp", plan) is not None


def test_retention_joins_one_row_a_month(spark, tmp_path):
    _saved_visits(spark, tmp_path)
    found = signup_cohort_retention(spark, str(tmp_path))
    assert sorted((r["month_number"], r["active"]) for r in found.collect()) == [(0, 0), (1, 1), (2, 1)]
    assert _summed_up_before_any_join(found)


def test_visits_are_checked_after_repeats_have_gone(spark, tmp_path):
    _saved_visits(spark, tmp_path)
    checked = checked_visits(read_table(spark, str(tmp_path), "engagement"), read_table(spark, str(tmp_path), "accounts"))
    assert sorted((r["user_id"], str(r["reason"])) for r in checked.collect()) == [
        (1, "None"), (1, "None"), (1, "None"), (1, "visited_invalid"), (1, "visited_null"), (7, "unknown_user")]
    assert _summed_up_before_any_join(checked)


def test_checking_accounts_sorts_no_visits(spark, tiny):
    checked = checked_visits(read_table(spark, tiny, "engagement"), read_table(spark, tiny, "accounts"))
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
