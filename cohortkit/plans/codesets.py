"""Jobs over diagnosis codes and concept vocabularies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import codes
from cohortkit.session import Tables


def expand_code_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICD-9 and ICD-10 roots of the heart-failure (I50) crosswalk lines."""
    return codes.expand_code_set(Tables(spark, data_dir).icd_crosswalk, "I50", root=True)


HEART_FAILURE_CODE_SET_SQL = """
SELECT DISTINCT code, version FROM (
  SELECT substr(icd9cm, 1, 3) AS code, 9 AS version FROM icd_crosswalk WHERE starts_with(substr(icd10cm, 1, 3), 'I50')
  UNION ALL
  SELECT substr(icd10cm, 1, 3), 10 FROM icd_crosswalk WHERE starts_with(substr(icd10cm, 1, 3), 'I50'))
WHERE code IS NOT NULL
"""


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses with version-9 codes converted to ICD-10 and the converted root."""
    t = Tables(spark, data_dir)
    return codes.standardize_codes(t.diagnoses_icd, t.icd_crosswalk)


CONVERTED_CODES_SQL = """
WITH first_match AS (SELECT diagnosis_code, arg_min_null(icd10cm, line_no) AS conv FROM icd_crosswalk
  WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code)
SELECT d.*, CASE WHEN d.icd_version = 9 THEN m.conv ELSE d.icd_code END AS root_icd10_convert,
  substr(CASE WHEN d.icd_version = 9 THEN m.conv ELSE d.icd_code END, 1, 3) AS root
FROM diagnoses_icd d LEFT JOIN first_match m ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = m.diagnosis_code
"""


def map_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's gender, race, ethnicity, visit and location values as concept ids."""
    t = Tables(spark, data_dir)
    stays = t.admissions.join(t.patients.select("subject_id", "gender"), "subject_id", "left")
    mapped = codes.map_concepts(stays, codes.STAY_CONCEPTS)
    return mapped.select("hadm_id", *codes.STAY_CONCEPTS)


def _case(column: str, mapping: dict) -> str:
    arms = " ".join(f"WHEN {column} = '{k}' THEN {v}" for k, v in mapping.items())
    return f"CAST(CASE {arms} ELSE 0 END AS BIGINT)"


STAY_CONCEPTS_SQL = f"""
SELECT a.hadm_id, {_case('p.gender', codes.GENDER_CONCEPTS)} AS gender_concept_id,
  {_case('a.race', codes.RACE_CONCEPTS)} AS race_concept_id,
  {_case('a.race', codes.ETHNICITY_CONCEPTS)} AS ethnicity_concept_id,
  {_case('a.admission_type', codes.VISIT_CONCEPTS)} AS visit_concept_id,
  {_case('a.admission_location', codes.ADMITTED_FROM_CONCEPTS)} AS admitted_from_concept_id,
  {_case('a.discharge_location', codes.DISCHARGED_TO_CONCEPTS)} AS discharged_to_concept_id
FROM admissions a LEFT JOIN patients p ON a.subject_id = p.subject_id
"""


def concept_map_review(stays: DataFrame, maps: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Every value of the stays with the concept that its mapping file gives.

    ``maps`` holds ``vocabulary -> (source column, mapping)``. Values are counted before the
    lookup, so the join sees one row for each distinct value.
    """
    found = []
    for vocabulary, (source, concept_map) in maps.items():
        values = stays.groupBy(F.col(source).alias("source_value")).agg(F.count(F.lit(1)).alias("n_stays"))
        values = codes.map_to_concepts(values, "source_value", concept_map, "concept_id", "listed")
        found.append(values.select(F.lit(vocabulary).alias("vocabulary"), "source_value", "n_stays", "listed", "concept_id"))
    return reduce(DataFrame.unionByName, found)
