"""Household energy survey: codebook-driven cleaning, weighted summaries, distribution
statistics, inference and the regression family for annual energy use (TOTALBTU).

Column rules come from the codebook, a small table that is read once and turned
into a single ``select``. All linear models are solved from per-fold Gram
matrices computed in one distributed pass (see ``strata.operators.glm``).
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.distributions import (Z_975, f_upper_np, f_upper_p, normal_cdf,
                                            normal_cdf_np, normal_ppf_np, normal_quantile,
                                            t_two_sided_np)
from strata.operators.forest import random_forest
from strata.operators.glm import FoldGram, elastic_net_exact, least_squares, ridge_solve, sse
from strata.operators.ordering import exact_quantiles, global_positions
from strata.operators.stats import correlation_matrix, equal_width_bin, null_safe_join, pearson, pivot_quantiles
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import job_dir

Y = "TOTALBTU"
X1 = "TOTSQFT_EN"
PASS_THROUGH = ["NWEIGHT", "TOTALBTU", "TOTALDOL"]
EXACT_FIT = 1e-9  # a row with so little left beside its leverage determines its own fit
RANGE_PIECE = r"^-?[0-9]+(\.[0-9]+)?\s*-\s*-?[0-9]+(\.[0-9]+)?$"


# ---------------------------------------------------------------------------
# codebook


def _pieces(col: Column) -> Column:
    parts = F.split(F.coalesce(col, F.lit("")), r"\r?\n")
    return F.filter(F.transform(parts, lambda s: F.trim(s)), lambda s: s != "")


def _mark(col: Column) -> Column:
    return F.coalesce(F.upper(F.trim(col)) == "X", F.lit(False))


def parsed_codebook(codebook: DataFrame) -> DataFrame:
    """variable, type, description, is_feature, is_include, data_type, codes, labels, label_list.

    A code's label is the one at the same place of the label list, if any; pairs whose
    code is a range of numbers are left out. ``label_list`` has all labels.
    """
    labels = _pieces(F.col("response_labels"))
    pairs = F.transform(_pieces(F.col("response_values")), lambda code, i: F.struct(code.alias("code"), F.get(labels, i).alias("label")))
    pairs = F.filter(pairs, lambda pair: ~pair["code"].rlike(RANGE_PIECE))
    return codebook.select(
        F.trim("variable").alias("variable"), F.trim("type").alias("type"),
        F.col("variable_description").alias("description"),
        _mark(F.col("feature")).alias("is_feature"), _mark(F.col("include")).alias("is_include"),
        F.upper(F.trim("data_type")).alias("data_type"),
        F.transform(pairs, lambda pair: pair["code"]).alias("codes"), F.transform(pairs, lambda pair: pair["label"]).alias("labels"),
        labels.alias("label_list"))


def survey_codebook_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per variable and code with its label; variables with repeated codes are rejected."""
    book = parsed_codebook(read_table(spark, data_dir, "codebook"))
    dup = F.size(F.array_distinct("codes")) < F.size("codes")
    rejected = book.where(dup).select("variable", F.lit("repeated code").alias("reason"))
    good = book.where(~dup)
    out = good.select("variable", "labels", F.posexplode("codes").alias("_i", "code")).select(
        "variable", "code", (F.col("_i") + 1).cast("int").alias("position"),
        F.try_element_at("labels", (F.col("_i") + 1).cast("int")).alias("label"))
    key = sinks.fingerprint(read_table(spark, data_dir, "codebook"), job="survey_codebook_labels")
    root = job_dir(spark, "survey_codebook_labels")
    sinks.publish(rejected, f"{root}/rejected", key)
    sinks.publish(out, f"{root}/labels", key)
    return out


def _codebook_rows(spark: SparkSession, data_dir: str) -> list:
    # the codebook describes the survey's columns: one small row per variable
    return parsed_codebook(read_table(spark, data_dir, "codebook")).collect()


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = read_table(spark, data_dir, "survey")
    rules = {r["variable"]: r for r in _codebook_rows(spark, data_dir)}
    cols = []
    for name in survey.columns:
        rule = rules.get(name)
        if name != "DOEID" and not (rule and rule["is_include"]):
            continue
        x = F.col(name)
        if rule is not None:
            labels = [s.lower() for s in rule["label_list"]]
            if rule["type"] == "Character":
                codes = F.array(*[F.lit(c) for c in rule["codes"]])
                pos = F.array_position(codes, F.trim(x))
                x = F.when(pos > 0, pos).cast("int")
            else:
                if any("know" in s for s in labels):
                    x = F.when(x == -9, F.lit(None)).otherwise(x)
                if rule["data_type"] == "INTEGER" and any("not applicable" in s for s in labels):
                    x = F.when(x == -2, F.lit(-1)).otherwise(x)
                x = x.cast(survey.schema[name].dataType)
        cols.append(x.alias(name))
    return survey.select(*cols)


def survey_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey cleaned by its codebook, written as a committed table."""
    cleaned = clean_survey(spark, data_dir)
    key = sinks.fingerprint(*_inputs(spark, data_dir), job="survey_clean")
    root = job_dir(spark, "survey_clean")
    sinks.publish(cleaned, f"{root}/clean", key)
    return sinks.read_committed(spark, f"{root}/clean", key).select(*cleaned.columns)


def survey_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed-value counts per imputation flag, paired with the column each flag covers."""
    survey = read_table(spark, data_dir, "survey")
    present = set(survey.columns)
    flags = [r["variable"] for r in _codebook_rows(spark, data_dir)
             if r["description"] and "imputation" in r["description"].lower()
             and r["variable"] in present]
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(f) == 1).alias(f) for f in flags]
    wide = survey.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(f).alias("flag"),
        F.lit(f[1:] if f.startswith("Z") and f[1:] in present else None).cast("string").alias("covered_column"),
        F.col(f).alias("imputed_rows")) for f in flags]))
    out = wide.select("_n", rows.alias("r"))
    return out.select("r.flag", "r.covered_column", "r.imputed_rows",
                      (F.col("r.imputed_rows") / F.col("_n")).alias("imputed_share"))


SURVEY_IMPUTATION_AUDIT_SQL = """
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'survey'),
flags AS (SELECT trim(variable) AS flag FROM codebook
          WHERE lower(variable_description) LIKE '%imputation%' AND trim(variable) IN (SELECT column_name FROM cols)),
long AS (UNPIVOT (SELECT COLUMNS('^Z') FROM survey) ON COLUMNS(*) INTO NAME flag VALUE v)
SELECT f.flag,
  CASE WHEN f.flag LIKE 'Z%' AND substr(f.flag, 2) IN (SELECT column_name FROM cols) THEN substr(f.flag, 2) END
    AS covered_column,
  count(*) FILTER (WHERE l.v = 1) AS imputed_rows,
  count(*) FILTER (WHERE l.v = 1) / (SELECT count(*) FROM survey) AS imputed_share
FROM flags f JOIN long l ON l.flag = f.flag GROUP BY f.flag
"""


# ---------------------------------------------------------------------------
# summaries


def survey_weighted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population totals and weighted mean energy use and cost per climate region."""
    s = read_table(spark, data_dir, "survey")
    out = s.groupBy("CLIMATE_REGION_PUB").agg(
        F.count(F.lit(1)).alias("households"), F.sum("NWEIGHT").alias("weighted_households"),
        F.sum(F.col("NWEIGHT") * F.col(Y)).alias("weighted_btu"),
        F.sum(F.col("NWEIGHT") * F.col("TOTALDOL")).alias("_wd"))
    return out.select("CLIMATE_REGION_PUB", "households", "weighted_households", "weighted_btu",
                      (F.col("weighted_btu") / F.col("weighted_households")).alias("weighted_mean_btu"),
                      (F.col("_wd") / F.col("weighted_households")).alias("weighted_mean_dollars"))


SURVEY_WEIGHTED_SUMMARY_SQL = """
SELECT CLIMATE_REGION_PUB, count(*) AS households, sum(NWEIGHT) AS weighted_households,
  sum(NWEIGHT * TOTALBTU) AS weighted_btu, sum(NWEIGHT * TOTALBTU) / sum(NWEIGHT) AS weighted_mean_btu,
  sum(NWEIGHT * TOTALDOL) / sum(NWEIGHT) AS weighted_mean_dollars
FROM survey GROUP BY CLIMATE_REGION_PUB
"""


def _with_overall(df: DataFrame, key: str) -> DataFrame:
    """Each row twice: once under its own ``key`` group and once under the overall group."""
    return df.withColumn("_grp", F.explode(F.array(
        F.struct(F.lit(False).alias("all"), F.col(key).alias("k")),
        F.struct(F.lit(True).alias("all"), F.lit(None).cast(df.schema[key].dataType).alias("k")))))


def survey_weighted_density(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Weighted histogram density of energy use per housing type and overall."""
    s = _with_overall(read_table(spark, data_dir, "survey").select("TYPEHUQ", Y, "NWEIGHT"), "TYPEHUQ")
    stats = s.groupBy("_grp").agg(F.min(Y).alias("lo"), F.max(Y).alias("hi"),
                                  F.sum("NWEIGHT").alias("total_w"))
    nb = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    stats = stats.withColumn("nb", nb)
    rows = s.join(stats, "_grp").withColumn("bin", equal_width_bin(F.col(Y), F.col("lo"), F.col("hi"), F.col("nb")))
    weights = rows.groupBy("_grp", "bin").agg(F.sum("NWEIGHT").alias("weight"))
    grid = stats.select("_grp", "lo", "hi", "nb", "total_w", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("nb")
    out = grid.join(weights, ["_grp", "bin"], "left").fillna(0.0, ["weight"])
    return out.select(
        F.col("_grp.k").alias("TYPEHUQ"), F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("bin") == F.col("nb"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        "weight",
        F.when(width > 0, F.col("weight") / (F.col("total_w") * width)).alias("density"))


SURVEY_WEIGHTED_DENSITY_SQL = """
WITH r AS (SELECT TYPEHUQ AS k, false AS overall, TOTALBTU AS y, NWEIGHT AS w FROM survey
           UNION ALL SELECT NULL, true, TOTALBTU, NWEIGHT FROM survey),
s AS (SELECT k, overall, min(y) AS lo, max(y) AS hi, sum(w) AS tw,
             CASE WHEN max(y) = min(y) THEN 1 ELSE 50 END AS nb FROM r GROUP BY k, overall),
b AS (SELECT r.k, r.overall, CASE WHEN s.hi = s.lo THEN 1
        ELSE least(CAST(floor((r.y - s.lo) * s.nb / (s.hi - s.lo)) AS INTEGER) + 1, s.nb) END AS bin, r.w
      FROM r JOIN s ON r.k IS NOT DISTINCT FROM s.k AND r.overall = s.overall),
g AS (SELECT s.*, unnest(range(1, s.nb + 1)) AS bin FROM s),
c AS (SELECT k, overall, bin, sum(w) AS weight FROM b GROUP BY 1, 2, 3)
SELECT g.k AS TYPEHUQ, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / g.nb) AS bin_lo,
  CASE WHEN g.bin = g.nb THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / g.nb) END AS bin_hi,
  coalesce(c.weight, 0.0) AS weight,
  CASE WHEN g.hi > g.lo THEN coalesce(c.weight, 0.0) / (g.tw * ((g.hi - g.lo) / g.nb)) END AS density
FROM g LEFT JOIN c ON g.k IS NOT DISTINCT FROM c.k AND g.overall = c.overall AND g.bin = c.bin
"""


def survey_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of energy use per housing type."""
    s = read_table(spark, data_dir, "survey").select("TYPEHUQ", Y).where(F.col(Y).isNotNull())
    q = pivot_quantiles(s, Y, ["TYPEHUQ"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = null_safe_join(s, q, ["TYPEHUQ"])
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    agg = joined.groupBy("TYPEHUQ").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col(Y) >= lo_fence, F.col(Y))).alias("lower_whisker"),
        F.max(F.when(F.col(Y) <= hi_fence, F.col(Y))).alias("upper_whisker"),
        F.count_if((F.col(Y) < lo_fence) | (F.col(Y) > hi_fence)).alias("outliers"))
    out = null_safe_join(agg, q, ["TYPEHUQ"])
    return out.select("TYPEHUQ", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


SURVEY_BOX_STATS_SQL = """
WITH q AS (SELECT TYPEHUQ, quantile_cont(TOTALBTU, 0.25) AS q1, quantile_cont(TOTALBTU, 0.5) AS median,
                  quantile_cont(TOTALBTU, 0.75) AS q3 FROM survey GROUP BY TYPEHUQ)
SELECT s.TYPEHUQ, count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(CASE WHEN TOTALBTU >= q1 - 1.5 * (q3 - q1) THEN TOTALBTU END) AS lower_whisker,
  max(CASE WHEN TOTALBTU <= q3 + 1.5 * (q3 - q1) THEN TOTALBTU END) AS upper_whisker,
  count(*) FILTER (WHERE TOTALBTU < q1 - 1.5 * (q3 - q1) OR TOTALBTU > q3 + 1.5 * (q3 - q1)) AS outliers
FROM survey s JOIN q ON s.TYPEHUQ = q.TYPEHUQ GROUP BY s.TYPEHUQ
"""


def survey_top_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten numeric survey columns most correlated with energy use."""
    s = read_table(spark, data_dir, "survey")
    numeric = [f.name for f in s.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in ("DOEID", Y)]
    wide = s.agg(*[pearson(c, Y).alias(c) for c in numeric])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("r")) for c in numeric])).alias("x"))
    long = long.select("x.column_name", "x.r").where(F.col("r").isNotNull())
    # one row per survey column: a small table
    w = Window.orderBy(F.abs("r").desc(), F.col("column_name").asc())
    return long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def survey_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of numeric survey columns over heated households, codes as stored."""
    s = read_table(spark, data_dir, "survey").where(F.col("TOTHSQFT") > 0)
    return correlation_matrix(s, [f.name for f in s.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != "DOEID"])


def _fisher(r: Column, n: Column) -> Column:
    return F.atanh(r) * F.sqrt(n - 3)


def survey_corr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher test of zero correlation between floor area and energy use, with a 95% interval."""
    s = read_table(spark, data_dir, "survey")
    both = F.col(X1).isNotNull() & F.col(Y).isNotNull()
    m = s.agg(F.count_if(both).alias("n"), pearson(X1, Y).alias("r"))
    z = _fisher(F.col("r"), F.col("n"))
    half = F.lit(Z_975) / F.sqrt(F.col("n") - 3)
    return m.select("n", "r", z.alias("z"), (2.0 * normal_cdf(-F.abs(z))).alias("p_two_sided"),
                    F.tanh(F.atanh("r") - half).alias("ci_low"), F.tanh(F.atanh("r") + half).alias("ci_high"))


def survey_corr_diff_test(spark: SparkSession, data_dir: str, first: int = 2, second: int = 3) -> DataFrame:
    """Test whether the floor-area correlation differs between detached and attached houses."""
    s = read_table(spark, data_dir, "survey")
    both = F.col(X1).isNotNull() & F.col(Y).isNotNull()
    g1, g2 = F.col("TYPEHUQ") == first, F.col("TYPEHUQ") == second
    m = s.agg(F.count_if(both & g1).alias("n1"), pearson(F.when(g1, F.col(X1)), F.when(g1, F.col(Y))).alias("r1"),
              F.count_if(both & g2).alias("n2"), pearson(F.when(g2, F.col(X1)), F.when(g2, F.col(Y))).alias("r2"))
    z = (F.atanh("r1") - F.atanh("r2")) / F.sqrt(F.lit(1.0) / (F.col("n1") - 3) + F.lit(1.0) / (F.col("n2") - 3))
    return m.select("n1", "r1", "n2", "r2", z.alias("z"), (2.0 * normal_cdf(-F.abs(z))).alias("p_two_sided"))


def survey_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of energy use on floor area, overall and per housing type."""
    s = read_table(spark, data_dir, "survey")
    both = F.col(X1).isNotNull() & F.col(Y).isNotNull()
    x, y = F.when(both, F.col(X1)), F.when(both, F.col(Y))
    out = s.rollup("TYPEHUQ").agg(
        F.count_if(both).alias("n"), F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"), pearson(X1, Y).alias("_r"),
        F.grouping_id().alias("_g"))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return out.select(F.when(F.col("_g") == 0, F.col("TYPEHUQ")).alias("TYPEHUQ"), "n",
                      slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      F.when(F.col("_vx") > 0, F.col("_r") * F.col("_r")).alias("r2"))


SURVEY_TREND_LINE_SQL = """
SELECT CASE WHEN GROUPING(TYPEHUQ) = 0 THEN TYPEHUQ END AS TYPEHUQ, regr_count(TOTALBTU, TOTSQFT_EN) AS n,
  CASE WHEN var_pop(TOTSQFT_EN) > 0 THEN regr_slope(TOTALBTU, TOTSQFT_EN) END AS slope,
  CASE WHEN var_pop(TOTSQFT_EN) > 0 THEN regr_intercept(TOTALBTU, TOTSQFT_EN) END AS intercept,
  CASE WHEN var_pop(TOTSQFT_EN) > 0 THEN power(corr(TOTSQFT_EN, TOTALBTU), 2) END AS r2
FROM survey GROUP BY ROLLUP (TYPEHUQ)
"""


# ---------------------------------------------------------------------------
# one-predictor model: ANOVA, influence, Q-Q points, nested comparison


def _simple_fit(s: DataFrame):
    """Scalar Columns of the least-squares line TOTALBTU ~ TOTSQFT_EN over all rows."""
    both = s.where(F.col(X1).isNotNull() & F.col(Y).isNotNull())
    m = both.agg(F.count(F.lit(1)).alias("n"), F.avg(X1).alias("mx"), F.avg(Y).alias("my"),
                 (F.var_pop(X1) * F.count(F.lit(1))).alias("sxx"),
                 (F.covar_pop(X1, Y) * F.count(F.lit(1))).alias("sxy"),
                 (F.var_pop(Y) * F.count(F.lit(1))).alias("syy"))
    get = {c: m.select(F.max(c)).scalar() for c in ("n", "mx", "my", "sxx", "sxy", "syy")}
    b1 = get["sxy"] / get["sxx"]
    b0 = get["my"] - b1 * get["mx"]
    return both, get, b0, b1


def survey_ols_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of squares, R-squared, adjusted R-squared and F test of the one-predictor model."""
    s = read_table(spark, data_dir, "survey")
    both, g, b0, b1 = _simple_fit(s)
    p = 2
    ess = b1 * b1 * g["sxx"]
    rss = g["syy"] - ess
    out = spark.range(1).select(
        g["n"].alias("n"), F.lit(p).alias("p"), rss.alias("rss"), ess.alias("ess"),
        g["syy"].alias("tss"), (ess / g["syy"]).alias("r2"))
    out = out.withColumn("adj_r2", 1 - (1 - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - p))
    out = out.withColumn("f_stat", (F.col("ess") / (p - 1)) / (F.col("rss") / (F.col("n") - p)))
    return out.withColumn("f_p_value", f_upper_p(F.col("f_stat"), F.lit(float(p - 1)),
                                                 (F.col("n") - p).cast("double")))


def survey_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage, internally studentized residual and Cook's distance of every household."""
    s = read_table(spark, data_dir, "survey")
    both, g, b0, b1 = _simple_fit(s)
    p = 2
    rss = g["syy"] - b1 * b1 * g["sxx"]
    sigma = F.sqrt(rss / (g["n"] - p))
    fitted = b0 + b1 * F.col(X1)
    resid = F.col(Y) - fitted
    h = F.lit(1.0) / g["n"] + (F.col(X1) - g["mx"]) ** 2 / g["sxx"]
    t = resid / (sigma * F.sqrt(1 - h))
    return both.select("DOEID", fitted.alias("fitted"), resid.alias("residual"), h.alias("leverage"),
                       t.alias("student_resid"), (t * t * h / (p * (1 - h))).alias("cooks_d"))


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered residuals of the one-predictor model against normal quantiles (Filliben positions)."""
    resid = survey_influence(spark, data_dir).select("DOEID", "residual")
    n = resid.select(F.count(F.lit(1))).scalar()
    pos = global_positions(resid, [F.col("residual"), F.col("DOEID")], name="position")
    last = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(F.col("position") == n, last).when(F.col("position") == 1, 1 - last)
         .otherwise((F.col("position") - 0.3175) / (n + 0.365)))
    return pos.select("DOEID", "position", "residual", normal_quantile(m).alias("theoretical"))


def survey_nested_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial F test and AIC: floor area alone against floor area, household size and income."""
    s = read_table(spark, data_dir, "survey")
    cols = [X1, "NHSLDMEM", "MONEYPY"]
    d = s.select(F.lit(1.0).alias("_one"), *[F.col(c).cast("double") for c in cols], F.col(Y))
    d = d.dropna()
    gram = FoldGram.compute(d, ["_one", *cols], Y, None)
    xtx, xty, yty, n = gram.total()

    def rss_of(idx):
        a = xtx[np.ix_(idx, idx)]
        b = least_squares(a, xty[idx])[0]
        return sse(b, a, xty[idx], yty)

    rss_r, rss_f = rss_of([0, 1]), rss_of([0, 1, 2, 3])
    pr, pf = 2, 4
    f = ((rss_r - rss_f) / (pf - pr)) / (rss_f / (n - pf))

    def aic(rss, p):
        return n * (np.log(2 * np.pi * rss / n) + 1) + 2 * p

    row = (int(n), float(rss_r), float(rss_f), pr, pf, float(f),
           float(f_upper_np([f], [pf - pr], [n - pf])[0]), float(aic(rss_r, pr)), float(aic(rss_f, pf)))
    return spark.createDataFrame([row], "n bigint, rss_reduced double, rss_full double, p_reduced int, "
                                        "p_full int, f_stat double, p_value double, aic_reduced double, "
                                        "aic_full double")


def survey_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the constant model predicting the training median of energy use."""
    s = read_table(spark, data_dir, "survey").select("DOEID", Y).where(F.col(Y).isNotNull())
    s = s.withColumn("split", F.when(F.pmod("DOEID", F.lit(5)) == 0, "test").otherwise("train"))
    med = exact_quantiles(s.where(F.col("split") == "train"), Y, [], [0.5]).select(F.max("q")).scalar()
    scored = s.withColumn("prediction", med).withColumn("_err", F.col(Y) - F.col("prediction"))
    return regression_report(scored, Y, "prediction").select(
        "split", "n", med.alias("prediction"), "r2", "rmse", "median_ae")


SURVEY_MEDIAN_BASELINE_SQL = """
WITH s AS (SELECT DOEID, TOTALBTU AS y, CASE WHEN DOEID % 5 = 0 THEN 'test' ELSE 'train' END AS split
           FROM survey WHERE TOTALBTU IS NOT NULL),
m AS (SELECT quantile_cont(y, 0.5) AS med FROM s WHERE split = 'train')
SELECT split, count(*) AS n, any_value(med) AS prediction,
  1 - sum((y - med) * (y - med)) / (var_pop(y) * count(*)) AS r2,
  sqrt(sum((y - med) * (y - med)) / count(*)) AS rmse, quantile_cont(abs(y - med), 0.5) AS median_ae
FROM s, m GROUP BY split
"""


def regression_report(scored: DataFrame, y: str, pred: str) -> DataFrame:
    """Per split: n, R-squared about the split's own mean, RMSE and median absolute error."""
    err = F.col(y) - F.col(pred)
    moments = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"))
    mae = exact_quantiles(scored.withColumn("_ae", F.abs(err)), "_ae", ["split"], [0.5])
    out = moments.join(mae.select("split", F.col("q").alias("median_ae")), "split")
    return out.select("split", "n", (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
                      F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "median_ae")


# ---------------------------------------------------------------------------
# model features


def _feature_frame(spark: SparkSession, data_dir: str):
    """Wide feature table of the cleaned survey and the metadata used to build it.

    FLOAT: z-score with population moments; ORDINAL: 0-based rank among sorted
    levels; BOOLEAN: kept when its population variance exceeds 0.16; INTEGER:
    unchanged; CATEGORICAL: indicators of every level but the smallest.
    """
    clean = clean_survey(spark, data_dir)
    rules = {r["variable"]: r for r in _codebook_rows(spark, data_dir)}
    feats = [c for c in clean.columns if c in rules and rules[c]["is_feature"]
             and c not in PASS_THROUGH]
    kinds = {c: rules[c]["data_type"] for c in feats}
    aggs = []
    for c in feats:
        if kinds[c] == "FLOAT":
            aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"sd_{c}")]
        elif kinds[c] == "BOOLEAN":
            aggs.append(F.var_pop(c).alias(f"var_{c}"))
        elif kinds[c] in ("ORDINAL", "CATEGORICAL"):
            # level lists are bounded by the codebook's code lists
            aggs.append(F.sort_array(F.collect_set(c)).alias(f"levels_{c}"))
    stats = clean.agg(*aggs).first().asDict() if aggs else {}
    exprs, names, meta = [], [], {"float": {}, "levels": {}, "boolean_kept": []}
    for c in feats:
        x = F.col(c).cast("double")
        kind = kinds[c]
        if kind == "FLOAT":
            m, s = stats[f"mean_{c}"], stats[f"sd_{c}"]
            meta["float"][c] = {"mean": m, "sd": s}
            exprs.append(((x - F.lit(m)) / F.lit(s if s else 1.0)).alias(c))
            names.append(c)
        elif kind == "ORDINAL":
            lv = stats[f"levels_{c}"]
            meta["levels"][c] = lv
            pos = F.array_position(F.array(*[F.lit(v) for v in lv]), F.col(c))
            exprs.append(F.when(F.col(c).isNotNull(), (pos - 1).cast("double")).alias(c))
            names.append(c)
        elif kind == "BOOLEAN":
            if stats[f"var_{c}"] is not None and stats[f"var_{c}"] > 0.16:
                meta["boolean_kept"].append(c)
                exprs.append(x.alias(c))
                names.append(c)
        elif kind == "CATEGORICAL":
            lv = stats[f"levels_{c}"]
            meta["levels"][c] = lv
            for v in lv[1:]:
                n = f"{c}_{str(v).replace('-', 'n')}"
                exprs.append(F.when(F.col(c).isNull(), None).otherwise((F.col(c) == F.lit(v)).cast("double")).alias(n))
                names.append(n)
        else:
            exprs.append(x.alias(c))
            names.append(c)
    passthrough = [F.col(c).cast("double").alias(c) for c in PASS_THROUGH if c in clean.columns]
    wide = clean.select("DOEID", *exprs, *passthrough)
    return wide, names, meta


def survey_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features in long form (DOEID, feature, value); scaling and levels are recorded."""
    wide, names, meta = _feature_frame(spark, data_dir)
    cols = [*names, *[c for c in PASS_THROUGH if c in wide.columns]]
    long = wide.select("DOEID", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols])).alias("f"))
    long = long.select("DOEID", "f.feature", "f.value")
    key = sinks.fingerprint(*_inputs(spark, data_dir), job="survey_feature_matrix")
    root = job_dir(spark, "survey_feature_matrix")
    sinks.publish(spark.createDataFrame([(json.dumps(meta, default=str),)], "metadata string"),
                  f"{root}/metadata", key)
    sinks.publish(long, f"{root}/features", key)
    return sinks.read_committed(spark, f"{root}/features", key).select("DOEID", "feature", "value")


def _design(spark: SparkSession, data_dir: str, with_weight: bool = False):
    """Complete-case design: DOEID, split, feature columns, y. Test rows have DOEID mod 5 = 0."""
    wide, names, _meta = _feature_frame(spark, data_dir)
    x_cols = [*names, "NWEIGHT"] if with_weight else list(names)
    d = wide.select("DOEID", *x_cols, F.col(Y).alias("y")).dropna()
    d = d.withColumn("split", F.when(F.pmod("DOEID", F.lit(5)) == 0, "test").otherwise("train"))
    return d, x_cols


def _split_gram(d: DataFrame, x_cols: list[str]) -> FoldGram:
    return FoldGram.compute(d.withColumn("_f", F.when(F.col("split") == "train", 0).otherwise(1)),
                            x_cols, "y", "_f", folds=2)


def _score(d: DataFrame, x_cols: list[str], beta) -> DataFrame:
    pred = F.lit(0.0)
    for c, b in zip(x_cols, beta):
        pred = pred + F.col(c) * F.lit(float(b))
    return d.withColumn("prediction", pred)


def _publish_report(spark, name, key, scored):
    root = job_dir(spark, name)
    sinks.publish(regression_report(scored, "y", "prediction"), f"{root}/report", key)


def _inputs(spark, data_dir):
    """The tables that every survey result follows from."""
    return read_table(spark, data_dir, "survey"), read_table(spark, data_dir, "codebook")


def _survey_key(spark, data_dir, job, **params):
    return sinks.fingerprint(*_inputs(spark, data_dir), job=job,
                             **params)


def _ols_inference(train, names):
    """(term, estimate, std_error, t_value, p_value) of each feature; null where they are not defined."""
    xtx, xty, yty, n = train
    beta, inverse, rank = least_squares(xtx, xty)
    free = int(n) - rank
    if free <= 0:
        return [(name, float(b), None, None, None) for name, b in zip(names, beta)]
    se = np.sqrt(np.maximum(np.diag(inverse), 0) * max(sse(beta, xtx, xty, yty), 0) / free)
    t = np.divide(beta, se, out=np.zeros_like(beta), where=se > 0)
    p = t_two_sided_np(t, np.full(len(beta), free))
    return [(name, float(b), float(e), *((float(tv), float(pv)) if e > 0 else (None, None)))
            for name, b, e, tv, pv in zip(names, beta, se, t, p)]


def survey_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept least squares of energy use on all features, with coefficient inference."""
    d, x_cols = _design(spark, data_dir)
    d = d.persist()
    gram = _split_gram(d, x_cols)
    train = gram.total([0])
    beta = least_squares(train[0], train[1])[0]
    rows = _ols_inference(train, x_cols)
    _publish_report(spark, "survey_ols", _survey_key(spark, data_dir, "survey_ols"), _score(d, x_cols, beta))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, "
                                       "t_value double, p_value double")


def _trimmed(spark: SparkSession, data_dir: str, limit: float = 3.0):
    """The design, its rows without large residuals, the features and the estimates before.

    Training rows whose internally studentized residual exceeds ``limit`` go. Fitted
    values and leverages are unique even when columns depend on each other. A row
    with leverage 1 is fitted exactly and stays, as do all rows when there are no
    residual degrees of freedom.
    """
    d, x_cols = _design(spark, data_dir)
    xtx, xty, yty, n = _split_gram(d, x_cols).total([0])
    beta, inverse, rank = least_squares(xtx, xty)
    s = np.sqrt(max(sse(beta, xtx, xty, yty), 0) / (n - rank)) if n > rank else np.inf

    @F.pandas_udf(T.DoubleType())
    def studentized(features: pd.Series, y: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy()) if len(features) else np.zeros((0, len(beta)))
        free = 1 - np.einsum("ij,jk,ik->i", x, inverse, x)
        scale = s * np.sqrt(np.where(free > EXACT_FIT, free, np.inf))
        return pd.Series(np.divide(y.to_numpy() - x @ beta, scale, out=np.zeros(len(y)), where=scale > 0))

    sized = d.withColumn("_t", F.when(F.col("split") == "train", studentized(F.array(*x_cols), F.col("y"))).otherwise(0.0)).persist()
    return sized.drop("_t"), sized.where(F.abs("_t") <= limit).drop("_t"), x_cols, beta


def survey_trim_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the no-intercept regression without training rows whose |studentized residual| > 3."""
    d, kept, x_cols, before = _trimmed(spark, data_dir)
    key = _survey_key(spark, data_dir, "survey_trim_refit")
    root = job_dir(spark, "survey_trim_refit")
    sinks.publish(kept.where(F.col("split") == "train"), f"{root}/trimmed_train", key)
    kept = sinks.read_committed(spark, f"{root}/trimmed_train", key).unionByName(d.where(F.col("split") == "test"))
    left = _split_gram(kept, x_cols).total([0])
    after = least_squares(left[0], left[1])[0]
    n_removed = d.where(F.col("split") == "train").count() - int(left[3])
    _publish_report(spark, "survey_trim_refit", key, _score(kept, x_cols, after))
    rows = [(c, float(a), float(b), n_removed) for c, a, b in zip(x_cols, before, after)]
    return spark.createDataFrame(rows, "term string, estimate_before double, estimate_after double, "
                                       "n_removed bigint")


def _cv_design(spark: SparkSession, data_dir: str, folds: int = 5):
    """Trimmed training rows with contiguous DOEID-ordered folds, plus test rows (fold -1)."""
    d, kept, x_cols, _before = _trimmed(spark, data_dir)
    train = kept.where(F.col("split") == "train")
    pos = global_positions(train, [F.col("DOEID")], name="_pos")
    n = train.select(F.count(F.lit(1))).scalar()
    base, rem = F.floor(n / folds), n % folds
    big = rem * (base + 1)
    r = F.col("_pos")
    fold = F.when(r <= big, F.floor((r - 1) / (base + 1))).otherwise(rem + F.floor((r - big - 1) / base))
    train = pos.withColumn("fold", fold.cast("int")).drop("_pos")
    test = d.where(F.col("split") == "test").withColumn("fold", F.lit(folds))
    return train.unionByName(test).persist(), x_cols


def _cv_elastic_net(gram: FoldGram, folds: int, grid: list[tuple[float, float]], idx=None):
    """Mean held-out MSE per (alpha, l1_ratio) and the chosen pair; fits on fold complements.

    All (fold, l1_ratio) problems of one alpha are solved together, warm-started
    from the previous (larger) alpha's solutions.
    """
    p = gram.xtx.shape[1]
    idx = list(range(p)) if idx is None else list(idx)
    ratios = sorted({r for _a, r in grid})
    alphas = sorted({a for a, _r in grid}, reverse=True)
    a_k, c_k = [], []
    for k in range(folds + 1):
        chosen = [j for j in range(folds) if j != k] if k < folds else list(range(folds))
        xtx, xty, _yty, n = gram.total(chosen)
        a_k.append(xtx[np.ix_(idx, idx)] / n)
        c_k.append(xty[idx] / n)
    problems = [(k, r) for k in range(folds + 1) for r in ratios]
    a = np.array([a_k[k] for k, _r in problems])
    c = np.array([c_k[k] for k, _r in problems])
    warm = None
    solutions = {}
    for alpha in alphas:
        l1 = np.array([alpha * r for _k, r in problems])
        l2 = np.array([alpha * (1 - r) for _k, r in problems])
        warm = elastic_net_exact(a, c, l1, l2, start=warm)
        for (k, r), b in zip(problems, warm):
            solutions[(k, alpha, r)] = b
    means = {}
    for (alpha, r) in grid:
        mses = []
        for k in range(folds):
            b = solutions[(k, alpha, r)]
            mses.append(sse(b, gram.xtx[k][np.ix_(idx, idx)], gram.xty[k][idx], gram.yty[k]) / gram.n[k])
        means[(alpha, r)] = float(np.mean(mses))
    best = min(means, key=lambda key: (means[key], key[0], key[1]))
    return best, solutions[(folds, best[0], best[1])], means


ALPHAS_PATH = [0.0001, 0.001, 0.01, 1.0, 10.0, 100.0, 1000.0]
EN_ALPHAS = [1e-5, 1e-4, 1e-3, 0.01, 1.0, 10.0, 100.0, 1000.0]
EN_RATIOS = [0.1, 0.5, 0.7, 0.9, 0.95, 0.99, 1.0]


def _fold_gram(spark, data_dir, folds=5):
    cv, x_cols = _cv_design(spark, data_dir, folds)
    return cv, x_cols, FoldGram.compute(cv, x_cols, "y", "fold", folds=folds + 1)


def survey_ridge_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Ridge regression (no intercept) with the penalty chosen by five contiguous folds."""
    cv, x_cols, gram = _fold_gram(spark, data_dir, folds)
    scores = {}
    for k in range(folds):
        xtx, xty, _yty, _n = gram.total([j for j in range(folds) if j != k])
        for a in ALPHAS_PATH:
            b = ridge_solve(xtx, xty, a)
            scores.setdefault(a, []).append(sse(b, gram.xtx[k], gram.xty[k], gram.yty[k]) / gram.n[k])
    best = min(ALPHAS_PATH, key=lambda a: (float(np.mean(scores[a])), a))
    xtx, xty, _yty, _n = gram.total(list(range(folds)))
    beta = ridge_solve(xtx, xty, best)
    scored = _score(cv.withColumn("split", F.when(F.col("fold") == folds, "test").otherwise("train")), x_cols, beta)
    _publish_report(spark, "survey_ridge_cv", _survey_key(spark, data_dir, "survey_ridge_cv"), scored)
    return spark.createDataFrame([(c, float(b), float(best)) for c, b in zip(x_cols, beta)],
                                 "term string, coefficient double, alpha double")


def _lasso(spark, data_dir, folds=5):
    cv, x_cols, gram = _fold_gram(spark, data_dir, folds)
    best, beta, _means = _cv_elastic_net(gram, folds, [(a, 1.0) for a in ALPHAS_PATH])
    return cv, x_cols, gram, best, beta


def survey_lasso_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Lasso regression (no intercept) with the penalty chosen by five contiguous folds."""
    _cv, x_cols, _gram, best, beta = _lasso(spark, data_dir, folds)
    return spark.createDataFrame([(c, float(b), float(best[0])) for c, b in zip(x_cols, beta)],
                                 "term string, coefficient double, alpha double")


def survey_elastic_net_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Elastic net with penalty and mixing ratio chosen from an 8 x 7 grid by five folds."""
    _cv, x_cols, gram = _fold_gram(spark, data_dir, folds)
    grid = [(a, r) for a in EN_ALPHAS for r in EN_RATIOS]
    best, beta, _means = _cv_elastic_net(gram, folds, grid)
    return spark.createDataFrame([(c, float(b), float(best[0]), float(best[1])) for c, b in zip(x_cols, beta)],
                                 "term string, coefficient double, alpha double, l1_ratio double")


def survey_select_then_fit(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Keep features with non-zero lasso weight, then fit a cross-validated elastic net on them."""
    cv, x_cols, gram, _best, lasso_beta = _lasso(spark, data_dir, folds)
    idx = [i for i, b in enumerate(lasso_beta) if abs(b) > 1e-5]
    grid = [(a, r) for a in EN_ALPHAS for r in EN_RATIOS]
    best, beta, _means = _cv_elastic_net(gram, folds, grid, idx)
    kept = [x_cols[i] for i in idx]
    scored = _score(cv.withColumn("split", F.when(F.col("fold") == folds, "test").otherwise("train")), kept, beta)
    _publish_report(spark, "survey_select_then_fit", _survey_key(spark, data_dir, "survey_select_then_fit"), scored)
    return spark.createDataFrame([(c, float(b), float(best[0]), float(best[1])) for c, b in zip(kept, beta)],
                                 "term string, coefficient double, alpha double, l1_ratio double")


# ---------------------------------------------------------------------------
# normal-score target model and tree ensembles


def _normal_scores(quantiles: np.ndarray):
    refs = np.linspace(0.0, 1.0, len(quantiles))
    bound = 1e-7

    @F.pandas_udf(T.DoubleType())
    def forward(y: pd.Series) -> pd.Series:
        v = y.to_numpy(dtype=np.float64)
        u = 0.5 * (np.interp(v, quantiles, refs) - np.interp(-v, -quantiles[::-1], -refs[::-1]))
        return pd.Series(normal_ppf_np(np.clip(u, bound, 1 - bound)))

    @F.pandas_udf(T.DoubleType())
    def backward(z: pd.Series) -> pd.Series:
        u = normal_cdf_np(z.to_numpy(dtype=np.float64))
        return pd.Series(np.interp(u, refs, quantiles))

    return forward, backward


def survey_quantile_target_model(spark: SparkSession, data_dir: str, folds: int = 5,
                                 n_quantiles: int = 1000) -> DataFrame:
    """Elastic net fitted on normal scores of energy use, predictions mapped back to energy units.

    The model (coefficients, feature names, chosen penalty and the target's
    quantile knots) is committed as a table; predictions are made from the
    reloaded table.
    """
    cv, x_cols = _cv_design(spark, data_dir, folds)
    train = cv.where(F.col("fold") < folds)
    probs = list(np.linspace(0.0, 1.0, n_quantiles))
    knots = exact_quantiles(train, "y", [], probs).orderBy("p").select("q")
    quantiles = np.array([r["q"] for r in knots.collect()], dtype=np.float64)
    forward, _backward = _normal_scores(quantiles)
    scored_target = cv.withColumn("y_score", forward(F.col("y")))
    gram = FoldGram.compute(scored_target, x_cols, "y_score", "fold", folds=folds + 1)
    grid = [(a, r) for a in EN_ALPHAS for r in EN_RATIOS]
    best, beta, _means = _cv_elastic_net(gram, folds, grid)
    key = _survey_key(spark, data_dir, "survey_quantile_target_model")
    root = job_dir(spark, "survey_quantile_target_model")
    rows = [("coef", c, i, float(b)) for i, (c, b) in enumerate(zip(x_cols, beta))]
    rows += [("knot", None, i, float(q)) for i, q in enumerate(quantiles)]
    rows += [("alpha", None, 0, float(best[0])), ("l1_ratio", None, 0, float(best[1]))]
    table = spark.createDataFrame(rows, "kind string, name string, idx int, value double")
    sinks.publish(table, f"{root}/model", key)
    saved = sinks.read_committed(spark, f"{root}/model", key).orderBy("kind", "idx").collect()
    names = [r["name"] for r in saved if r["kind"] == "coef"]
    coefs = [r["value"] for r in saved if r["kind"] == "coef"]
    knots_saved = np.array([r["value"] for r in saved if r["kind"] == "knot"])
    _fwd, back = _normal_scores(knots_saved)
    z = F.lit(0.0)
    for c, b in zip(names, coefs):
        z = z + F.col(c) * F.lit(b)
    out = cv.select("DOEID", F.when(F.col("fold") == folds, "test").otherwise("train").alias("split"),
                    "y", back(z).alias("prediction"))
    sinks.publish(regression_report(out, "y", "prediction"), f"{root}/report", key)
    return out


def survey_random_forest(spark: SparkSession, data_dir: str, trees: int = 2100, depth: int = 20,
                         seed: int = 3) -> DataFrame:
    """Random forest regression of energy use (bootstrap samples, square-root feature draws)."""
    d, x_cols = _design(spark, data_dir, with_weight=True)
    scored, imp = random_forest(d.persist(), "DOEID", x_cols, "y", F.col("split") == "train", trees, depth, seed)
    out = scored.select("DOEID", "split", "y", "prediction")
    key = _survey_key(spark, data_dir, "survey_random_forest", trees=trees, depth=depth, seed=seed)
    root = job_dir(spark, "survey_random_forest")
    sinks.publish(spark.createDataFrame([(c, float(v)) for c, v in zip(x_cols, imp)],
                                        "feature string, importance double"), f"{root}/importances", key)
    sinks.publish(regression_report(out, "y", "prediction"), f"{root}/report", key)
    return out
