"""Time-aligned jobs: as-of joins of measurements to stays, follow-up and readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.columns import col
from cohortkit.operators import temporal
from cohortkit.operators.asof import asof_join
from cohortkit.operators.cohort import closest_vitals
from cohortkit.session import Tables

# Ranking of measurements recorded on the same date: the backward match prefers the
# highest sequence number, then the greatest name and value; the forward match the least.
BACKWARD_PREFERENCE = (("seq_num", "desc"), ("result_name", "desc"), ("result_value", "desc"))
FORWARD_PREFERENCE = (("seq_num", "asc"), ("result_name", "asc"), ("result_value", "asc"))


def _bmi(t: Tables) -> DataFrame:
    return t.omr.filter(col("result_name").startswith("BMI")).select(
        "subject_id", "chartdate", "seq_num", "result_name", "result_value"
    )


def _stays(t: Tables) -> DataFrame:
    return t.admissions.select("subject_id", "hadm_id", "admittime")


def _asof_bmi(spark: SparkSession, data_dir: str, direction: str, prefer) -> DataFrame:
    t = Tables(spark, data_dir)
    out = asof_join(_stays(t), _bmi(t), "admittime", "chartdate", by=["subject_id"], direction=direction,
                    prefer=prefer)
    return out.select("subject_id", "hadm_id", "admittime", "chartdate", "result_value")


def asof_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay with the patient's latest BMI dated at or before admission."""
    return _asof_bmi(spark, data_dir, "backward", BACKWARD_PREFERENCE)


def asof_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay with the patient's earliest BMI dated at or after admission."""
    return _asof_bmi(spark, data_dir, "forward", FORWARD_PREFERENCE)


def asof_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay with the patient's BMI nearest to admission (the earlier one on a tie)."""
    t = Tables(spark, data_dir)
    out = asof_join(_stays(t), _bmi(t), "admittime", "chartdate", by=["subject_id"], direction="nearest",
                    prefer=BACKWARD_PREFERENCE, prefer_forward=FORWARD_PREFERENCE)
    return out.select("subject_id", "hadm_id", "admittime", "chartdate", "result_value")


NEAREST_BMI_SQL = """
WITH bmi AS (SELECT * FROM omr WHERE starts_with(result_name, 'BMI')),
b AS (SELECT a.hadm_id, m.chartdate, m.result_value FROM admissions a LEFT JOIN LATERAL (
  SELECT * FROM bmi o WHERE o.subject_id = a.subject_id AND CAST(o.chartdate AS TIMESTAMP) <= a.admittime
  ORDER BY o.chartdate DESC, o.seq_num DESC, o.result_name DESC, o.result_value DESC LIMIT 1) m ON true),
f AS (SELECT a.hadm_id, m.chartdate, m.result_value FROM admissions a LEFT JOIN LATERAL (
  SELECT * FROM bmi o WHERE o.subject_id = a.subject_id AND CAST(o.chartdate AS TIMESTAMP) >= a.admittime
  ORDER BY o.chartdate ASC, o.seq_num ASC, o.result_name ASC, o.result_value ASC LIMIT 1) m ON true)
SELECT a.subject_id, a.hadm_id, a.admittime,
  CASE WHEN b.chartdate IS NULL THEN f.chartdate WHEN f.chartdate IS NULL THEN b.chartdate
       WHEN f.chartdate - a.admittime < a.admittime - b.chartdate THEN f.chartdate ELSE b.chartdate END AS chartdate,
  CASE WHEN b.chartdate IS NULL THEN f.result_value WHEN f.chartdate IS NULL THEN b.result_value
       WHEN f.chartdate - a.admittime < a.admittime - b.chartdate THEN f.result_value ELSE b.result_value END
    AS result_value
FROM admissions a JOIN b ON a.hadm_id = b.hadm_id JOIN f ON a.hadm_id = f.hadm_id
"""

LATEST_BMI_SQL = """
SELECT a.subject_id, a.hadm_id, a.admittime, m.chartdate, m.result_value FROM admissions a LEFT JOIN LATERAL (
  SELECT * FROM omr o WHERE starts_with(o.result_name, 'BMI') AND o.subject_id = a.subject_id
    AND CAST(o.chartdate AS TIMESTAMP) <= a.admittime
  ORDER BY o.chartdate DESC, o.seq_num DESC, o.result_name DESC, o.result_value DESC LIMIT 1) m ON true
"""

EARLIEST_BMI_SQL = """
SELECT a.subject_id, a.hadm_id, a.admittime, m.chartdate, m.result_value FROM admissions a LEFT JOIN LATERAL (
  SELECT * FROM omr o WHERE starts_with(o.result_name, 'BMI') AND o.subject_id = a.subject_id
    AND CAST(o.chartdate AS TIMESTAMP) >= a.admittime
  ORDER BY o.chartdate ASC, o.seq_num ASC, o.result_name ASC, o.result_value ASC LIMIT 1) m ON true
"""


def asof_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay with the latest eGFR measurement of any patient dated at or before
    admission (no grouping key; ranges of time spread the work)."""
    t = Tables(spark, data_dir)
    egfr = t.omr.filter(col("result_name") == "eGFR").select(
        col("subject_id").alias("egfr_subject_id"), "chartdate", "seq_num", "result_value")
    out = asof_join(t.admissions.select("hadm_id", "admittime"), egfr, "admittime", "chartdate", by=(),
                    direction="backward",
                    prefer=(("egfr_subject_id", "desc"), ("seq_num", "desc"), ("result_value", "desc")))
    return out.select("hadm_id", "admittime", "egfr_subject_id", "chartdate", "result_value")


LATEST_EGFR_SQL = """
SELECT a.hadm_id, a.admittime, m.subject_id AS egfr_subject_id, m.chartdate, m.result_value
FROM admissions a LEFT JOIN LATERAL (
  SELECT * FROM omr o WHERE o.result_name = 'eGFR' AND CAST(o.chartdate AS TIMESTAMP) <= a.admittime
  ORDER BY o.chartdate DESC, o.subject_id DESC, o.seq_num DESC, o.result_value DESC LIMIT 1) m ON true
"""


def closest_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay with the BMI and integer blood pressures recorded nearest to admission
    under the exact names 'BMI (kg/m2)' and 'Blood Pressure'."""
    t = Tables(spark, data_dir)
    out = closest_vitals(t.admissions.select("subject_id", "hadm_id", "admittime"), t.omr, exact=True,
                         integer_pressure=True)
    return out.select("hadm_id", "bmi", "bp_systolic", "bp_diastolic")


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIM = "E' \\t\\n\\r'"

CLOSEST_VITALS_SQL = f"""
WITH bmi AS (SELECT a.hadm_id, m.result_value FROM admissions a LEFT JOIN LATERAL (
  SELECT * FROM omr o WHERE o.subject_id = a.subject_id AND o.result_name = 'BMI (kg/m2)'
  ORDER BY abs(epoch_us(CAST(o.chartdate AS TIMESTAMP) - a.admittime)), o.chartdate, o.seq_num DESC LIMIT 1) m
  ON a.admittime IS NOT NULL),
bp AS (SELECT a.hadm_id, trim(split_part(m.result_value, '/', 1), {_TRIM}) AS s,
  trim(split_part(m.result_value, '/', 2), {_TRIM}) AS d FROM admissions a LEFT JOIN LATERAL (
  SELECT * FROM omr o WHERE o.subject_id = a.subject_id AND o.result_name = 'Blood Pressure'
  ORDER BY abs(epoch_us(CAST(o.chartdate AS TIMESTAMP) - a.admittime)), o.chartdate, o.seq_num DESC LIMIT 1) m
  ON a.admittime IS NOT NULL)
SELECT a.hadm_id,
  CASE WHEN regexp_full_match(trim(bmi.result_value, {_TRIM}), '{_NUMBER}')
       THEN CAST(trim(bmi.result_value, {_TRIM}) AS DOUBLE) END AS bmi,
  CASE WHEN regexp_full_match(bp.s, '[+-]?[0-9]+') THEN TRY_CAST(bp.s AS INTEGER) END AS bp_systolic,
  CASE WHEN regexp_full_match(bp.d, '[+-]?[0-9]+') THEN TRY_CAST(bp.d AS INTEGER) END AS bp_diastolic
FROM admissions a JOIN bmi ON a.hadm_id = bmi.hadm_id JOIN bp ON a.hadm_id = bp.hadm_id
"""


def followup_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay flagged when the patient is admitted again within 14 days of discharge."""
    adm = Tables(spark, data_dir).admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    return temporal.followup_exists(adm, gap_days=14).select("subject_id", "hadm_id", "has_followup")


FOLLOWUP_SQL = """
SELECT a.subject_id, a.hadm_id, coalesce((SELECT bool_or(b.admittime > a.dischtime
  AND b.admittime <= a.dischtime + INTERVAL 14 DAY) FROM admissions b WHERE b.subject_id = a.subject_id), false)
  AS has_followup FROM admissions a
"""


def readmission_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay as case, control, redundant or last by 14-day readmission after the
    patient's first stay."""
    adm = Tables(spark, data_dir).admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    return temporal.readmission_partition(adm, gap_days=14).select("subject_id", "hadm_id", "partition")


READMISSION_PARTITION_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS rn,
  count(*) OVER (PARTITION BY subject_id) AS n FROM admissions),
f AS (SELECT subject_id, dischtime AS fd FROM o WHERE rn = 1),
c AS (SELECT f.subject_id, coalesce(bool_or(o.admittime > f.fd AND o.admittime <= f.fd + INTERVAL 14 DAY), false)
  AS is_case FROM f JOIN o ON f.subject_id = o.subject_id GROUP BY f.subject_id)
SELECT o.subject_id, o.hadm_id, CASE WHEN o.n = 1 THEN 'control'
  WHEN o.rn = 1 THEN CASE WHEN c.is_case THEN 'case' ELSE 'control' END
  WHEN o.rn = o.n THEN 'last' ELSE 'redundant' END AS partition
FROM o JOIN c ON o.subject_id = c.subject_id
"""
