import numpy as np
from pyspark.sql import functions as F

from strata.plans import survey


def _pdf(spark, folder):
    return spark.read.parquet(f"{folder}/survey.parquet").toPandas()


def test_influence_and_trend_line_agree_with_numpy(spark, sf001):
    pdf = _pdf(spark, sf001)
    slope, intercept = np.polyfit(pdf["TOTSQFT_EN"], pdf["TOTALBTU"], 1)
    overall = survey.survey_trend_line(spark, sf001).where(F.col("TYPEHUQ").isNull()).first()
    assert abs(overall["slope"] - slope) < 1e-8 * abs(slope) and abs(overall["intercept"] - intercept) < 1e-6 * abs(intercept)
    inf = survey.survey_influence(spark, sf001).toPandas()
    assert abs(inf["leverage"].sum() - 2.0) < 1e-9
    r = np.corrcoef(pdf["TOTSQFT_EN"], pdf["TOTALBTU"])[0, 1]
    assert abs(survey.survey_corr_test(spark, sf001).first()["r"] - r) < 1e-12


def test_weighted_density_integrates_to_one(spark, odd):
    d = survey.survey_weighted_density(spark, odd).where(F.col("density").isNotNull())
    sums = d.groupBy("TYPEHUQ").agg(F.sum(F.col("density") * (F.col("bin_hi") - F.col("bin_lo"))).alias("s"))
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums.collect())


def test_codebook_labels_and_cleaning_rules(spark, sf001):
    labels = survey.survey_codebook_labels(spark, sf001)
    per = labels.groupBy("variable").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("code").alias("d"),
                                         F.max("position").alias("m"))
    assert all(r["n"] == r["d"] == r["m"] for r in per.collect())
    assert labels.where(F.col("variable") == "EDUCATION").count() == 0
    clean = survey.survey_clean(spark, sf001)
    assert clean.where(F.col("SMARTMETER") == -9).count() == 0
    assert clean.where(F.col("SIZEOFGARAGE") == -2).count() == 0
    assert "TOTCSQFT" not in clean.columns and "ZSTORIES" not in clean.columns
    assert dict(clean.dtypes)["METROMICRO"] == "int"


def test_feature_matrix_scaling_and_encoding(spark, sf001):
    long = survey.survey_feature_matrix(spark, sf001)
    stats = {r["feature"]: r for r in long.groupBy("feature").agg(
        F.avg("value").alias("m"), F.stddev_pop("value").alias("s"), F.min("value").alias("lo"),
        F.count("value").alias("n")).collect()}
    for name in ("TOTSQFT_EN", "TOTHSQFT"):
        assert abs(stats[name]["m"]) < 1e-9 and abs(stats[name]["s"] - 1) < 1e-9
    assert stats["YEARMADERANGE"]["lo"] == 0.0
    assert "FUELHEAT_n2" not in stats and any(k.startswith("FUELHEAT_") for k in stats)
    assert {"NWEIGHT", "TOTALBTU", "TOTALDOL"} <= set(stats)
    households = spark.read.parquet(f"{sf001}/survey.parquet").count()
    assert all(r["n"] <= households for r in stats.values())
