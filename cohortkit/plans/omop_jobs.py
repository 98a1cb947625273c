"""OMOP common data model jobs over the heart-failure cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import codes, omop
from cohortkit.plans.cohort_jobs import HEART_FAILURE_COHORT_SQL, cohort_of
from cohortkit.session import Tables, materialize, work_path
from cohortkit.sources.files import export_tables


def _cohort(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Cohort stays with demographics and the feature groups ``more``."""
    return cohort_of(spark, data_dir, groups=("demographics", *more))


def omop_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OMOP person row per cohort patient, from the earliest stay."""
    return omop.omop_person(_cohort(spark, data_dir, "admissions"))


def omop_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OMOP visit_occurrence row per cohort stay."""
    return omop.omop_visit(_cohort(spark, data_dir, "admissions"))


def omop_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """OMOP measurement rows for the BMI and pressures of each cohort stay."""
    return omop.omop_measurement(_cohort(spark, data_dir, "admissions", "measurements"))


def omop_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """OMOP death rows of cohort patients who died in a stay with a known date of death."""
    return omop.omop_death(_cohort(spark, data_dir, "admissions"))


def export_omop(cohort: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the OMOP tables of ``cohort`` as CSV folders under ``out_dir`` and return the path
    of each table written; empty tables are left out."""
    done = export_tables(cohort.sparkSession, omop.omop_tables(cohort), out_dir)
    return {r["table_name"]: r["path"] for r in done.collect() if r["written"]}


def omop_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four OMOP tables written as CSV folders; one row per table with its count and
    whether it was written (empty tables are skipped)."""
    cohort = materialize(_cohort(spark, data_dir, "admissions", "measurements"), "cohort")
    out = export_tables(spark, omop.omop_tables(cohort), work_path(spark, "omop"))
    return out.select("table_name", "row_count", "written")


def _exported(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """``table``, also written as a CSV folder with headers unless it is empty."""
    table = materialize(table, name)
    export_tables(spark, {name: table}, work_path(spark, "omop"))
    return table


def omop_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OMOP condition_occurrence row per diagnosis of a cohort stay, exported as CSV."""
    stays = _cohort(spark, data_dir, "admissions")
    return _exported(spark, omop.omop_condition(stays, Tables(spark, data_dir).diagnoses_icd), "condition_occurrence")


def omop_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OMOP drug_exposure row per prescription of a cohort stay, exported as CSV."""
    stays = _cohort(spark, data_dir)
    return _exported(spark, omop.omop_drug_exposure(stays, Tables(spark, data_dir).prescriptions), "drug_exposure")


def omop_drug_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuous periods in which cohort patients took a drug, exported as CSV."""
    exposures = omop.omop_drug_exposure(_cohort(spark, data_dir), Tables(spark, data_dir).prescriptions)
    return _exported(spark, omop.omop_drug_era(exposures), "drug_era")


def _case(column: str, mapping: dict) -> str:
    arms = " ".join(f"WHEN {column} = '{k}' THEN {v}" for k, v in mapping.items())
    return f"CAST(CASE {arms} ELSE 0 END AS BIGINT)"


OMOP_VISIT_SQL = f"""
WITH cohort AS ({HEART_FAILURE_COHORT_SQL})
SELECT hadm_id AS visit_occurrence_id, subject_id AS person_id,
  {_case('admission_type', codes.VISIT_CONCEPTS)} AS visit_concept_id,
  CAST(admittime AS DATE) AS visit_start_date, admittime AS visit_start_datetime,
  CAST(dischtime AS DATE) AS visit_end_date, dischtime AS visit_end_datetime,
  CAST({omop.VISIT_TYPE_CONCEPT} AS BIGINT) AS visit_type_concept_id, NULL::BIGINT AS provider_id,
  NULL::BIGINT AS care_site_id, CAST(hadm_id AS VARCHAR) AS visit_source_value, 0::BIGINT AS visit_source_concept_id,
  {_case('admission_location', codes.ADMITTED_FROM_CONCEPTS)} AS admitted_from_concept_id,
  admission_location AS admitted_from_source_value,
  {_case('discharge_location', codes.DISCHARGED_TO_CONCEPTS)} AS discharged_to_concept_id,
  discharge_location AS discharged_to_source_value
FROM cohort
"""

OMOP_DEATH_SQL = f"""
WITH cohort AS ({HEART_FAILURE_COHORT_SQL})
SELECT subject_id AS person_id, min(dod) AS death_date, CAST(min(dod) AS TIMESTAMP) AS death_datetime,
  CAST({omop.DEATH_TYPE_CONCEPT} AS BIGINT) AS death_type_concept_id, NULL::BIGINT AS cause_concept_id,
  NULL::VARCHAR AS cause_source_value, NULL::BIGINT AS cause_source_concept_id
FROM cohort WHERE hospital_expire_flag = 1 AND dod IS NOT NULL GROUP BY subject_id
"""

OMOP_PERSON_SQL = f"""
WITH cohort AS ({HEART_FAILURE_COHORT_SQL}),
firsts AS (SELECT * FROM cohort QUALIFY row_number() OVER (PARTITION BY subject_id
  ORDER BY admittime IS NULL, admittime, hadm_id) = 1)
SELECT subject_id AS person_id, {_case('gender', codes.GENDER_CONCEPTS)} AS gender_concept_id,
  CAST(anchor_year - age AS INTEGER) AS year_of_birth, NULL::INTEGER AS month_of_birth, NULL::INTEGER AS day_of_birth,
  make_timestamp(anchor_year - age, 1, 1, 0, 0, 0) AS birth_datetime,
  {_case('race', codes.RACE_CONCEPTS)} AS race_concept_id,
  {_case('race', codes.ETHNICITY_CONCEPTS)} AS ethnicity_concept_id,
  NULL::BIGINT AS location_id, NULL::BIGINT AS provider_id, NULL::BIGINT AS care_site_id,
  CAST(subject_id AS VARCHAR) AS person_source_value, gender AS gender_source_value,
  0::BIGINT AS gender_source_concept_id, race AS race_source_value, 0::BIGINT AS race_source_concept_id,
  race AS ethnicity_source_value, 0::BIGINT AS ethnicity_source_concept_id
FROM firsts
"""

OMOP_CONDITION_SQL = f"""
WITH cohort AS ({HEART_FAILURE_COHORT_SQL}),
s AS (SELECT subject_id, hadm_id, min(admittime) AS a, min(dischtime) AS z FROM cohort GROUP BY ALL)
SELECT s.subject_id AS person_id, s.hadm_id AS visit_occurrence_id, min(d.icd_code) AS condition_source_value,
  CAST(a AS DATE) AS condition_start_date, a AS condition_start_datetime, CAST(z AS DATE) AS condition_end_date,
  z AS condition_end_datetime
FROM s JOIN diagnoses_icd d ON s.subject_id = d.subject_id AND s.hadm_id = d.hadm_id
GROUP BY s.subject_id, s.hadm_id, a, z, d.seq_num
"""

OMOP_DRUG_EXPOSURE_SQL = f"""
WITH cohort AS (SELECT DISTINCT subject_id, hadm_id FROM ({HEART_FAILURE_COHORT_SQL}))
SELECT subject_id AS person_id, hadm_id AS visit_occurrence_id, starttime AS drug_exposure_start_datetime,
  stoptime AS drug_exposure_end_datetime, CAST(stoptime AS DATE) AS verbatim_end_date, drug AS drug_source_value,
  route AS route_source_value, dose_unit_rx AS dose_unit_source_value
FROM (SELECT DISTINCT * FROM prescriptions) SEMI JOIN cohort USING (subject_id, hadm_id)
"""

OMOP_DRUG_ERA_SQL = f"""
WITH x AS (SELECT person_id, lower(regexp_replace(drug_source_value, '^\\s+|\\s+$', '', 'g')) AS drug, CAST(drug_exposure_start_datetime AS DATE) AS s,
    greatest(CAST(drug_exposure_start_datetime AS DATE), verbatim_end_date) AS e
  FROM ({OMOP_DRUG_EXPOSURE_SQL}) WHERE drug_exposure_start_datetime IS NOT NULL),
o AS (SELECT *, s - max(e) OVER (PARTITION BY person_id, drug ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS apart FROM x),
n AS (SELECT *, count(*) FILTER (apart IS NULL OR apart > 30) OVER (PARTITION BY person_id, drug ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS era FROM o)
SELECT person_id, 0::BIGINT AS drug_concept_id, drug AS drug_source_value, min(s) AS drug_era_start_date, max(e) AS drug_era_end_date,
  count(*) AS drug_exposure_count, CAST(sum(CASE WHEN apart BETWEEN 2 AND 30 THEN apart - 1 ELSE 0 END) AS BIGINT) AS gap_days
FROM n GROUP BY person_id, drug, era
"""
