"""Product engagement: clean visits, trailing activity, adoption labels, features and model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.timeseries import (MICROS_PER_DAY, trailing_counts,
                                         utc_date, whole_days_between)
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import job_dir, stored

WEEK_US = 7 * MICROS_PER_DAY


def visits(engagement: DataFrame) -> DataFrame:
    """Distinct visits: rows with visited = 1, exact repeats counted once."""
    return (engagement.where(F.col("visited") == 1)
            .select("user_id", "time_stamp").distinct())


def visits_in_week(engagement: DataFrame) -> DataFrame:
    """Distinct visits (rows with visited = 1), each with the user's visits of the seven days up to it."""
    return trailing_counts(engagement.where(F.col("visited") == 1), "user_id", "time_stamp", WEEK_US, "visits_7d")


def engagement_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every visit, the same user's visits in the trailing seven days (itself included)."""
    return visits_in_week(read_table(spark, data_dir, "engagement"))


ENGAGEMENT_ROLLING_7D_SQL = """
WITH v AS (SELECT DISTINCT user_id, time_stamp FROM engagement WHERE visited = 1)
SELECT a.user_id, a.time_stamp,
  (SELECT count(*) FROM v b WHERE b.user_id = a.user_id
     AND b.time_stamp > a.time_stamp - INTERVAL 7 DAY AND b.time_stamp <= a.time_stamp) AS visits_7d
FROM v a
"""


def adoption_labels_from(accounts: DataFrame, engagement: DataFrame, min_visits: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adoption and visit figures of every account; ``keep`` names further account columns to return."""
    per_user = visits_in_week(engagement).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_visits"), F.max("visits_7d").alias("max_visits_7d"))
    out = accounts.select("user_id", *keep).join(per_user, "user_id", "left").fillna(
        0, ["n_visits", "max_visits_7d"])
    return out.select("user_id", (F.col("max_visits_7d") >= min_visits).cast("int").alias("adopted"),
                      "n_visits", "max_visits_7d", *keep)


def adoption_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopted = at least three visits within some seven-day window, for every account."""
    return adoption_labels_from(read_table(spark, data_dir, "accounts"),
                                read_table(spark, data_dir, "engagement"))


ADOPTION_LABELS_SQL = """
WITH v AS (SELECT DISTINCT user_id, time_stamp FROM engagement WHERE visited = 1),
c AS (SELECT a.user_id, a.time_stamp,
        (SELECT count(*) FROM v b WHERE b.user_id = a.user_id
           AND b.time_stamp > a.time_stamp - INTERVAL 7 DAY AND b.time_stamp <= a.time_stamp) AS w
      FROM v a),
u AS (SELECT user_id, count(*) AS n, max(w) AS m FROM c GROUP BY user_id)
SELECT acc.user_id, CAST(coalesce(m, 0) >= 3 AS INTEGER) AS adopted,
       coalesce(n, 0) AS n_visits, coalesce(m, 0) AS max_visits_7d
FROM accounts acc LEFT JOIN u ON acc.user_id = u.user_id
"""


def adoption_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, adopters and adoption rate per account creation source."""
    labels = adoption_labels_from(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "engagement"),
                                  keep=("creation_source",))
    out = labels.groupBy("creation_source").agg(
        F.count(F.lit(1)).alias("users"), F.sum("adopted").cast("bigint").alias("adopters"))
    return out.select("creation_source", "users", "adopters",
                      (F.col("adopters") / F.col("users")).alias("adoption_rate"))


ADOPTION_RATE_BY_SOURCE_SQL = """
WITH v AS (SELECT DISTINCT user_id, time_stamp FROM engagement WHERE visited = 1),
c AS (SELECT a.user_id, (SELECT count(*) FROM v b WHERE b.user_id = a.user_id
        AND b.time_stamp > a.time_stamp - INTERVAL 7 DAY AND b.time_stamp <= a.time_stamp) AS w FROM v a),
u AS (SELECT user_id, max(w) AS m FROM c GROUP BY user_id)
SELECT creation_source, count(*) AS users, CAST(sum(CASE WHEN coalesce(m, 0) >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS adopters,
  sum(CASE WHEN coalesce(m, 0) >= 3 THEN 1 ELSE 0 END) / count(*) AS adoption_rate
FROM accounts acc LEFT JOIN u ON acc.user_id = u.user_id GROUP BY creation_source
"""


def adoption_features_from(accounts: DataFrame) -> DataFrame:
    anchor_s = accounts.select(F.max("last_session_creation_time")).scalar()
    anchor_us = anchor_s * F.lit(1_000_000)
    last_us = F.col("last_session_creation_time") * F.lit(1_000_000)
    return accounts.select(
        "user_id", "creation_source", "opted_in_to_mailing_list", "enabled_for_marketing_drip",
        F.col("invited_by_user_id").isNotNull().cast("int").alias("invited"),
        whole_days_between(last_us, anchor_us).alias("days_since_session"),
        whole_days_between(F.unix_micros("creation_time"), anchor_us).alias("account_age"))


def adoption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invitation flag, days since last session and account age relative to the latest session."""
    return adoption_features_from(read_table(spark, data_dir, "accounts"))


ADOPTION_FEATURES_SQL = """
WITH a AS (SELECT max(last_session_creation_time) AS anchor FROM accounts)
SELECT user_id, creation_source, opted_in_to_mailing_list, enabled_for_marketing_drip,
  CAST(invited_by_user_id IS NOT NULL AS INTEGER) AS invited,
  CAST(floor((a.anchor - last_session_creation_time) / 86400.0) AS BIGINT) AS days_since_session,
  CAST(floor((a.anchor * 1000000 - epoch_us(creation_time)) / 86400000000.0) AS BIGINT) AS account_age
FROM accounts, a
"""


def _ingest_key(spark: SparkSession, data_dir: str) -> str:
    return sinks.fingerprint(read_table(spark, data_dir, "engagement"), read_table(spark, data_dir, "accounts"),
                             job="engagement_ingest")


def checked_visits(engagement: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct visit rows, each with the ``reason`` to reject it or null.

    Repeats go before the accounts are joined: after it, all rows of a busy user would meet in one task.
    The join keeps accounts in memory and lets visits pass, so that task sorts nothing.
    """
    known = accounts.select("user_id").distinct().withColumn("_known", F.lit(True)).hint("shuffle_hash")
    reason = (F.when(F.col("visited").isNull(), F.lit("visited_null"))
              .when(F.col("visited") != 1, F.lit("visited_invalid"))
              .when(F.col("_known").isNull(), F.lit("unknown_user")))
    return engagement.distinct().join(known, "user_id", "left").withColumn("reason", reason).drop("_known")


def engagement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, de-duplicate and publish the visit table; bad rows go to quarantine.

    Returns the committed clean table. Running again on the same input reuses
    the committed table; a stopped run leaves no committed rows behind.
    """
    checked = stored(checked_visits(read_table(spark, data_dir, "engagement"), read_table(spark, data_dir, "accounts")))
    clean = (checked.where(F.col("reason").isNull())
             .select("time_stamp", "user_id", utc_date(F.col("time_stamp")).alias("visit_date"))
             .hint("rebalance", "visit_date"))
    quarantine = checked.where(F.col("reason").isNotNull()).select("time_stamp", "user_id", "visited", "reason")
    key = _ingest_key(spark, data_dir)
    root = job_dir(spark, "engagement_ingest")
    sinks.publish(quarantine, f"{root}/quarantine", key)
    sinks.publish(clean, f"{root}/clean", key, partition_by=["visit_date"])
    out = sinks.read_committed(spark, f"{root}/clean", key)
    return out.select(F.col("time_stamp").cast("timestamp"), F.col("user_id").cast("bigint"),
                      F.col("visit_date").cast("date"))


ENGAGEMENT_INGEST_SQL = """
SELECT DISTINCT e.time_stamp, e.user_id, CAST(e.time_stamp AS DATE) AS visit_date
FROM engagement e JOIN accounts a ON e.user_id = a.user_id
WHERE e.visited = 1
"""


def engagement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined rows of the last committed engagement ingest, with reasons."""
    engagement_ingest(spark, data_dir)
    key = _ingest_key(spark, data_dir)
    return sinks.read_committed(spark, f"{job_dir(spark, 'engagement_ingest')}/quarantine", key)


ADOPTION_CS = [float(c) for c in __import__("numpy").logspace(-4, 4, 10)]
ADOPTION_SCALED = ["days_since_session", "account_age"]


def _adoption_frame(spark: SparkSession, data_dir: str, seed: int):
    from strata.operators.features import hash_folds, hash_split, levels, one_hot
    accounts = read_table(spark, data_dir, "accounts")
    # every pass of the fit and every report reads the labels: count the visits once
    labels = stored(adoption_labels_from(accounts, read_table(spark, data_dir, "engagement")).select("user_id", "adopted"))
    feats = adoption_features_from(accounts).join(labels, "user_id")
    feats = feats.dropna(subset=["creation_source", "opted_in_to_mailing_list",
                                 "enabled_for_marketing_drip", "days_since_session", "account_age"])
    src_cols, src_names = one_hot("creation_source", levels(feats, "creation_source"))
    frame = feats.select("user_id", "adopted", *src_cols,
                         F.col("opted_in_to_mailing_list").cast("double").alias("opted_in_to_mailing_list"),
                         F.col("enabled_for_marketing_drip").cast("double").alias("enabled_for_marketing_drip"),
                         *[F.col(c).cast("double").alias(c) for c in ADOPTION_SCALED])
    frame = hash_folds(hash_split(frame, "user_id", 0.2, seed), "user_id", 5, seed)
    passthrough = [*src_names, "opted_in_to_mailing_list", "enabled_for_marketing_drip"]
    return frame, passthrough


def _fit_adoption_model(spark: SparkSession, data_dir: str, seed: int = 31):
    """Fit (or reload the committed) adoption model; returns (scored frame, model)."""
    from strata.operators.classification import ScaledLogistic
    frame, passthrough = _adoption_frame(spark, data_dir, seed)
    key = sinks.fingerprint(read_table(spark, data_dir, "engagement"), read_table(spark, data_dir, "accounts"),
                            job="adoption_model", seed=seed)
    root = job_dir(spark, "adoption_model")
    if sinks.committed_path(spark, f"{root}/model", key):
        model = ScaledLogistic.from_table(sinks.read_committed(spark, f"{root}/model", key))
    else:
        train = frame.where(F.col("split") == "train")
        model = ScaledLogistic.fit_cv(train, ADOPTION_SCALED, passthrough, "adopted", "fold",
                                      cs=ADOPTION_CS)
        sinks.publish(model.table(spark), f"{root}/model", key)
    scored = frame.select("user_id", "split", "adopted", model.probability().alias("probability"))
    scored = scored.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
    return scored, model, root, key


def adoption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated logistic adoption model; scores every account with complete features.

    The fitted model (feature names, training scaling, coefficients) and the
    test accuracy and confusion matrix are committed under the job folder.
    """
    from strata.operators.classification import confusion_counts
    scored, model, root, key = _fit_adoption_model(spark, data_dir)
    test = scored.where(F.col("split") == "test")
    sinks.publish(confusion_counts(test, "adopted", "predicted", [0, 1]), f"{root}/test_confusion", key)
    sinks.publish(test.agg(F.avg((F.col("adopted") == F.col("predicted")).cast("double"))
                           .alias("test_accuracy")), f"{root}/test_accuracy", key)
    return scored


def adoption_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adoption model's named coefficients ranked by value and by magnitude."""
    _scored, model, _root, _key = _fit_adoption_model(spark, data_dir)
    return model.coefficients(spark)


def user_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id named anywhere, and whether accounts, visits or invitations name it."""
    accounts = read_table(spark, data_dir, "accounts")
    places = {
        "has_account": accounts.select("user_id"),
        "has_visits": read_table(spark, data_dir, "engagement").select("user_id"),
        "has_invited": accounts.select(F.col("invited_by_user_id").alias("user_id")),
    }
    named = [ids.select(F.col("user_id").cast("long"), *[F.lit(name == place).alias(name) for name in places])
             for place, ids in places.items()]
    return (reduce(DataFrame.unionAll, named).where("user_id is not null")
            .groupBy("user_id").agg(*[F.bool_or(name).alias(name) for name in places]))


USER_REFERENCE_AUDIT_SQL = """
WITH ids AS (SELECT user_id FROM accounts UNION SELECT invited_by_user_id FROM accounts UNION SELECT user_id FROM engagement)
SELECT user_id, user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) AS has_account,
  user_id IN (SELECT user_id FROM engagement WHERE user_id IS NOT NULL) AS has_visits,
  user_id IN (SELECT invited_by_user_id FROM accounts WHERE invited_by_user_id IS NOT NULL) AS has_invited
FROM ids WHERE user_id IS NOT NULL
"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new accounts that visit in each later month, months without visits included."""
    accounts = read_table(spark, data_dir, "accounts").select(
        "user_id", "creation_time", F.trunc(utc_date(F.col("creation_time")), "month").alias("cohort_month"))
    month = F.trunc(utc_date(F.col("time_stamp")), "month")
    # a user's last visit of a month tells whether any came after the sign-up, so that one row a month is joined
    monthly = (read_table(spark, data_dir, "engagement").where("visited = 1")
               .groupBy("user_id", month.alias("month")).agg(F.max("time_stamp").alias("last_visit")))
    returned = (monthly.join(accounts, "user_id").where("last_visit >= creation_time")
                .select("cohort_month", "month", "user_id").distinct())
    active = returned.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = accounts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("accounts"))
    last = active.agg(F.max("month")).first()[0]
    grid = sizes.where(F.col("cohort_month") <= F.lit(last).cast("date")).select(
        "cohort_month", "accounts",
        F.explode(F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_number"), "accounts",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("accounts")).alias("retention"))


SIGNUP_COHORT_RETENTION_SQL = """
WITH a AS (SELECT user_id, creation_time, date_trunc('month', creation_time)::DATE AS cohort_month FROM accounts),
v AS (SELECT cohort_month, date_trunc('month', time_stamp)::DATE AS month, count(DISTINCT user_id) AS active
      FROM engagement JOIN a USING (user_id) WHERE visited = 1 AND time_stamp >= creation_time GROUP BY ALL),
g AS (SELECT cohort_month, count(*) AS accounts, unnest(generate_series(0,
        date_diff('month', cohort_month, (SELECT max(month) FROM v)))) AS month_number FROM a GROUP BY cohort_month)
SELECT g.cohort_month, month_number::INT AS month_number, accounts, coalesce(active, 0) AS active, coalesce(active, 0) / accounts AS retention
FROM g LEFT JOIN v ON g.cohort_month = v.cohort_month AND date_diff('month', v.cohort_month, v.month) = month_number
"""
