"""Encoding, scaling and sampling jobs over stays and synthetic visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, hours_between
from cohortkit.operators import encoding, sampling
from cohortkit.session import Tables

# Columns of the synthetic visits treated as categories, here and in the quality checks.
DISCRETE_COLUMNS = ["gender", "admission_type", "admission_location", "insurance", "race", "marital_status",
                    "hospital_expire_flag"]


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marital status and insurance of each stay as indicator columns."""
    adm = Tables(spark, data_dir).admissions.select("hadm_id", "marital_status", "insurance")
    return encoding.one_hot(adm, ["marital_status", "insurance"])


def one_hot_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission type indicators over one vocabulary fitted on real and synthetic rows."""
    t = Tables(spark, data_dir)
    real = t.admissions.select(F.lit("real").alias("source"), col("hadm_id").alias("row_id"), "admission_type")
    synth = t.synthetic_visits.select(F.lit("synthetic").alias("source"), col("synth_id").alias("row_id"),
                                      "admission_type")
    vocab = encoding.fit_vocabulary([real, synth], ["admission_type"])
    # Both sides have the same columns in the same order; a positional union avoids
    # resolving indicator names that differ only in case.
    return encoding.one_hot(real, ["admission_type"], vocab).union(encoding.one_hot(synth, ["admission_type"], vocab))


def auto_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic visits with numeric columns as doubles and the others one-hot encoded."""
    sv = Tables(spark, data_dir).synthetic_visits
    features = [c for c in sv.columns if c not in ("synth_id", "hospital_expire_flag")]
    return encoding.auto_encode(sv, features, keep=["synth_id"])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI and hours of stay of synthetic visits as z-scores."""
    sv = Tables(spark, data_dir).synthetic_visits.select("synth_id", "bmi", "los_hours")
    return encoding.standardize(sv, ["bmi", "los_hours"])


ZSCORES_SQL = """
WITH m AS (SELECT avg(bmi) FILTER (WHERE NOT isnan(bmi)) AS mb, stddev_pop(bmi) FILTER (WHERE NOT isnan(bmi)) AS sb,
  avg(los_hours) FILTER (WHERE NOT isnan(los_hours)) AS ml,
  stddev_pop(los_hours) FILTER (WHERE NOT isnan(los_hours)) AS sl FROM synthetic_visits)
SELECT synth_id,
  CASE WHEN bmi IS NULL OR isnan(bmi) THEN NULL WHEN sb = 0 THEN 0.0 ELSE (bmi - mb) / sb END AS bmi,
  CASE WHEN los_hours IS NULL OR isnan(los_hours) THEN NULL WHEN sl = 0 THEN 0.0 ELSE (los_hours - ml) / sl END
    AS los_hours
FROM synthetic_visits, m
"""


def standardize_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic hours of stay scaled by the mean and deviation of the real stays."""
    t = Tables(spark, data_dir)
    real = t.admissions.select(hours_between(col("admittime"), col("dischtime")).alias("los_hours"))
    scaler = encoding.fit_scaler(real, ["los_hours"])
    return scaler.transform(t.synthetic_visits.select("synth_id", "los_hours"))


REAL_SCALED_SYNTHETIC_HOURS_SQL = """
WITH h AS (SELECT epoch_us(dischtime - admittime) / 3600e6 AS x FROM admissions
  WHERE admittime IS NOT NULL AND dischtime IS NOT NULL),
m AS (SELECT avg(x) AS mu, stddev_pop(x) AS sd FROM h)
SELECT synth_id, CASE WHEN los_hours IS NULL OR isnan(los_hours) THEN NULL WHEN sd = 0 THEN 0.0
  ELSE (los_hours - mu) / sd END AS los_hours FROM synthetic_visits, m
"""


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 70/30 train/test split of synthetic visits."""
    sv = Tables(spark, data_dir).synthetic_visits.select("synth_id")
    return sampling.split_random(sv, ["synth_id"], train_size=0.7, seed=0)


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 70/30 split of synthetic visits keeping the death-label proportions."""
    sv = Tables(spark, data_dir).synthetic_visits.select("synth_id", "hospital_expire_flag")
    return sampling.split_stratified(sv, ["synth_id"], "hospital_expire_flag", train_size=0.7, seed=0)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All in-hospital deaths plus as many surviving stays, drawn with seed 42."""
    adm = Tables(spark, data_dir).admissions.select("hadm_id", "hospital_expire_flag")
    return sampling.balance_classes(adm, ["hadm_id"], "hospital_expire_flag", seed=42)
