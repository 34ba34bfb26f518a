"""Resampling and proportion tests: bootstrap intervals and tests on customer balances,
a two-proportion test and a permutation test on document labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.distributions import Z_975, normal_cdf
from strata.operators.resampling import bootstrap_means, hypergeometric_draws
from strata.operators.stats import null_safe_join
from strata.sources.tables import read_table


def bootstrap_mean_ci(spark: SparkSession, data_dir: str, reps: int = 10_000,
                      seed: int = 7) -> DataFrame:
    """95% percentile bootstrap interval of the mean balance per market segment."""
    customer = (read_table(spark, data_dir, "customer")
                .select("c_custkey", "c_acctbal", "c_mktsegment")
                .where(F.col("c_acctbal").isNotNull()))
    observed = customer.groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("c_acctbal").alias("mean"))
    means = bootstrap_means(customer, "c_acctbal", "c_custkey", "c_mktsegment", reps, seed)
    # reps values per segment: bounded by the replicate count, not by the data
    ci = means.groupBy("c_mktsegment").agg(
        F.percentile("mean", 0.025).alias("ci_low"), F.percentile("mean", 0.975).alias("ci_high"))
    out = null_safe_join(observed, ci, ["c_mktsegment"])
    return out.select("c_mktsegment", "n", "mean", "ci_low", "ci_high",
                      ((F.col("ci_high") - F.col("ci_low")) / 2).alias("margin"))


def bootstrap_mean_test(spark: SparkSession, data_dir: str, mu: float = 4500.0,
                        reps: int = 10_000, seed: int = 11) -> DataFrame:
    """Bootstrap test of mean balance = ``mu`` by resampling data shifted to mean ``mu``."""
    customer = (read_table(spark, data_dir, "customer").select("c_custkey", "c_acctbal")
                .where(F.col("c_acctbal").isNotNull()))
    stats = customer.agg(F.count(F.lit(1)).alias("n"), F.avg("c_acctbal").alias("observed"))
    observed = stats.select(F.max("observed")).scalar()
    shifted = customer.withColumn("_x", F.col("c_acctbal") - observed + F.lit(mu))
    means = bootstrap_means(shifted, "_x", "c_custkey", None, reps, seed)
    p_lower = means.select(F.avg((F.col("mean") <= observed).cast("double"))).scalar()
    return stats.select(
        "n", "observed", p_lower.alias("p_lower"),
        F.least(F.lit(1.0), 2 * F.least(p_lower, 1 - p_lower)).alias("p_two_sided"))


def _label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.where(F.col("quality").isin(0, 1) & F.col("toxic").isin(0, 1))


def toxic_rate_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z test and unpooled interval: toxic share, low vs high quality."""
    lab = _label_groups(spark, data_dir)
    q, t = F.col("quality"), F.col("toxic")
    m = lab.agg(F.count_if(q == 0).alias("n1"), F.count_if(q == 1).alias("n2"),
                F.count_if((q == 0) & (t == 1)).alias("k1"), F.count_if((q == 1) & (t == 1)).alias("k2"))
    p1 = F.try_divide(F.col("k1"), F.col("n1"))
    p2 = F.try_divide(F.col("k2"), F.col("n2"))
    m = m.withColumn("p1", p1).withColumn("p2", p2).withColumn("diff", F.col("p1") - F.col("p2"))
    p = F.try_divide(F.col("k1") + F.col("k2"), F.col("n1") + F.col("n2"))
    se0 = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), F.col("n1")) + F.try_divide(F.lit(1.0), F.col("n2"))))
    z = F.when((p > 0) & (p < 1), F.try_divide(F.col("diff"), se0))
    se1 = F.sqrt(F.try_divide(F.col("p1") * (1 - F.col("p1")), F.col("n1"))
                 + F.try_divide(F.col("p2") * (1 - F.col("p2")), F.col("n2")))
    m = m.withColumn("z", z)
    return m.select("n1", "n2", "p1", "p2", "diff", "z",
                    (2.0 * normal_cdf(-F.abs(F.col("z")))).alias("p_value"),
                    (F.col("diff") - Z_975 * se1).alias("ci_low"),
                    (F.col("diff") + Z_975 * se1).alias("ci_high"))


def permutation_diff_test(spark: SparkSession, data_dir: str, reps: int = 10_000,
                          seed: int = 5) -> DataFrame:
    """Permutation test of the difference in toxic share between quality groups.

    Reassigning rows to groups of fixed sizes only changes how many toxic rows
    fall in group 1, which is hypergeometric; each replicate draws that count.
    """
    lab = _label_groups(spark, data_dir)
    q, t = F.col("quality"), F.col("toxic")
    counts = lab.agg(F.count_if(q == 0).alias("n1"), F.count_if(q == 1).alias("n2"),
                     F.count_if((q == 0) & (t == 1)).alias("k1"), F.count_if(t == 1).alias("k"))
    n1, n2, k1, k = (counts.select(F.max(c)).scalar() for c in ("n1", "n2", "k1", "k"))
    reps_df = spark.range(reps).select(F.col("id").alias("rep"))
    drawn = hypergeometric_draws(reps_df, "rep", k, n1 + n2 - k, n1, seed)
    # differences scaled by n1 * n2 stay integral, so |d| >= |observed| is exact
    scaled = F.col("drawn") * n2 - (k - F.col("drawn")) * n1
    obs_scaled = k1 * n2 - (k - k1) * n1
    drawn = drawn.withColumn("_s", scaled).withColumn("diff", F.try_divide(F.col("_s"), n1 * n2))
    summary = drawn.agg(
        F.avg((F.abs(F.col("_s")) >= F.abs(obs_scaled)).cast("double")).alias("p_two_sided"),
        F.percentile("diff", 0.025).alias("null_lo"), F.percentile("diff", 0.975).alias("null_hi"))
    observed = F.try_divide(k1, n1) - F.try_divide(k - k1, n2)
    return summary.select(observed.alias("observed"), "p_two_sided", "null_lo", "null_hi")
