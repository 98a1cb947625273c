"""Cohort jobs: each reads the raw tables of a data folder and builds one cohort table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.asof import asof_join
from cohortkit.operators.codes import expand_code_set
from cohortkit.operators.cohort import closest_vitals
from cohortkit.plans import cohorts
from cohortkit.session import Tables, materialize, work_path


def cohort_of(spark: SparkSession, data_dir: str, icd_code: str = "I50", groups=cohorts.FEATURE_GROUPS) -> DataFrame:
    """The lazy heart-failure cohort plan over the tables of ``data_dir``."""
    t = Tables(spark, data_dir)
    needs = {"patients": "demographics", "admissions": "admissions", "omr": "measurements", "prescriptions": "medication_count"}
    tables = {table: getattr(t, table) for table, group in needs.items() if group in groups}
    return cohorts.build_cohort(t.diagnoses_icd, t.icd_crosswalk, **tables, icd_code=icd_code, groups=groups)


def cohort_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-failure stays of all ages with their admission and diagnosis count alone."""
    return cohort_of(spark, data_dir, groups=("admissions", "diagnosis_count"))


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult heart-failure stays with demographics, stay length, counts and nearest
    vitals, written as a Parquet table in the shared work folder and read back."""
    path = work_path(spark, "cohort")
    cohort_of(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIM = "E' \\t\\n\\r'"


def _nearest_sql(prefix: str) -> str:
    return f"""SELECT v.*, m.chartdate, m.result_value FROM v LEFT JOIN LATERAL (
  SELECT * FROM omr o WHERE o.subject_id = v.subject_id AND starts_with(o.result_name, '{prefix}')
  ORDER BY abs(epoch_us(CAST(o.chartdate AS TIMESTAMP) - v.admittime)), o.chartdate, o.seq_num DESC,
    o.result_name DESC LIMIT 1) m ON v.admittime IS NOT NULL"""


def _number_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, {_TRIM}), '{_NUMBER}') THEN CAST(trim({expr}, {_TRIM}) AS DOUBLE) END"


HEART_FAILURE_COHORT_SQL = f"""
WITH codes AS (SELECT DISTINCT code FROM (
    SELECT substr(icd9cm, 1, 3) AS code FROM icd_crosswalk WHERE starts_with(substr(icd10cm, 1, 3), 'I50')
    UNION ALL SELECT substr(icd10cm, 1, 3) FROM icd_crosswalk WHERE starts_with(substr(icd10cm, 1, 3), 'I50'))
  WHERE code IS NOT NULL),
stays AS (SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE substr(icd_code, 1, 3) IN (SELECT code FROM codes)
  AND subject_id IS NOT NULL AND hadm_id IS NOT NULL),
v AS (SELECT s.subject_id, s.hadm_id, p.gender, p.anchor_age AS age, p.anchor_year, p.anchor_year_group, p.dod,
    p.anchor_year - p.anchor_age AS yob,
    p.anchor_year + 2019 - TRY_CAST(right(p.anchor_year_group, 4) AS INTEGER) AS min_valid_year,
    a.admittime, a.dischtime, a.deathtime, a.admission_type, a.admission_location, a.discharge_location, a.insurance,
    a.language, a.marital_status, a.race, a.hospital_expire_flag, a.dischtime - a.admittime AS los,
    epoch_us(a.dischtime - a.admittime) / 3600e6 AS los_hours
  FROM stays s JOIN patients p ON s.subject_id = p.subject_id AND p.anchor_age >= 18
  LEFT JOIN admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id),
bmi AS ({_nearest_sql('BMI')}),
bp AS ({_nearest_sql('Blood Pressure')})
SELECT v.*, nd.n AS n_diagnoses, bmi.chartdate AS chartdate_x, {_number_sql('bmi.result_value')} AS bmi,
  bp.chartdate AS chartdate_y, {_number_sql("split_part(bp.result_value, '/', 1)")} AS bp_systolic,
  {_number_sql("split_part(bp.result_value, '/', 2)")} AS bp_diastolic, nm.n AS n_medications
FROM v JOIN bmi ON v.hadm_id = bmi.hadm_id JOIN bp ON v.hadm_id = bp.hadm_id
LEFT JOIN (SELECT hadm_id, count(seq_num) AS n FROM diagnoses_icd GROUP BY hadm_id) nd ON v.hadm_id = nd.hadm_id
LEFT JOIN (SELECT hadm_id, count(*) AS n FROM prescriptions WHERE hadm_id IS NOT NULL GROUP BY hadm_id) nm
  ON v.hadm_id = nm.hadm_id
"""


STAYS_WITH_ADMISSION_SQL = """
WITH codes AS (SELECT DISTINCT unnest([substr(icd9cm, 1, 3), substr(icd10cm, 1, 3)]) AS code FROM icd_crosswalk
  WHERE starts_with(substr(icd10cm, 1, 3), 'I50')),
s AS (SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE substr(icd_code, 1, 3) IN (SELECT code FROM codes WHERE code IS NOT NULL)
  AND subject_id IS NOT NULL AND hadm_id IS NOT NULL)
SELECT s.subject_id, s.hadm_id, a.* EXCLUDE (subject_id, hadm_id), a.dischtime - a.admittime AS los,
  epoch_us(a.dischtime - a.admittime) / 3600e6 AS los_hours, d.n_diagnoses
FROM s LEFT JOIN admissions a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
LEFT JOIN (SELECT hadm_id, count(seq_num) AS n_diagnoses FROM diagnoses_icd GROUP BY hadm_id) d ON s.hadm_id = d.hadm_id
"""


def converted_code_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving admissions of stays whose converted ICD-10 root contains I50."""
    t = Tables(spark, data_dir)
    return cohorts.converted_code_cohort(t.diagnoses_icd, t.icd_crosswalk, t.admissions, "I50", True)


CONVERTED_CODE_COHORT_SQL = """
WITH first_match AS (SELECT diagnosis_code, arg_min_null(icd10cm, line_no) AS conv FROM icd_crosswalk
  WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code),
conv AS (SELECT d.hadm_id, substr(CASE WHEN d.icd_version = 9 THEN m.conv ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN first_match m ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = m.diagnosis_code)
SELECT a.*, a.dischtime - a.admittime AS los,
  CAST(trunc(epoch_us(a.dischtime - a.admittime) / 3600e6 + 0.5) AS BIGINT) AS los_hours
FROM admissions a WHERE a.hospital_expire_flag = 0
  AND a.hadm_id IN (SELECT hadm_id FROM conv WHERE root IS NOT NULL AND contains(root, 'I50'))
"""


def _converted_sql(filter_deaths: bool) -> str:
    deaths = "a.hospital_expire_flag = 0 AND" if filter_deaths else ""
    return f"""
WITH first_match AS (SELECT diagnosis_code, arg_min_null(icd10cm, line_no) AS conv FROM icd_crosswalk
  WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code),
conv AS (SELECT d.hadm_id, substr(CASE WHEN d.icd_version = 9 THEN m.conv ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN first_match m ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = m.diagnosis_code)
SELECT a.*, a.dischtime - a.admittime AS los,
  CAST(trunc(epoch_us(a.dischtime - a.admittime) / 3600e6 + 0.5) AS BIGINT) AS los_hours
FROM admissions a WHERE {deaths}
  a.hadm_id IN (SELECT hadm_id FROM conv WHERE root IS NOT NULL AND contains(root, 'I50'))
"""


def _patient_info_sql(filter_deaths: bool) -> str:
    return f"""
SELECT c.subject_id, c.hadm_id, c.admittime, c.dischtime, c.los, c.los_hours, c.admission_type, c.admission_location,
  c.discharge_location, c.insurance, c.race AS ethnicity, c.marital_status, c.hospital_expire_flag, p.anchor_year,
  p.anchor_age, p.anchor_year - p.anchor_age AS yob,
  p.anchor_year + 2019 - TRY_CAST(right(p.anchor_year_group, 4) AS INTEGER) AS min_valid_year, p.dod, p.gender,
  p.anchor_age AS age
FROM ({_converted_sql(filter_deaths)}) c JOIN patients p ON c.subject_id = p.subject_id
WHERE p.anchor_age >= 18 AND p.anchor_year + 2019 - TRY_CAST(right(p.anchor_year_group, 4) AS INTEGER) IS NOT NULL
"""


PATIENT_INFO_SQL = _patient_info_sql(True)


def _study_features_sql(stays: str) -> str:
    """Diagnosis count, exact-name closest vitals and medication count of ``stays``."""
    def nearest(name: str) -> str:
        return f"""SELECT s.hadm_id, m.result_value FROM stays s LEFT JOIN LATERAL (
  SELECT * FROM omr o WHERE o.subject_id = s.subject_id AND o.result_name = '{name}'
  ORDER BY abs(epoch_us(CAST(o.chartdate AS TIMESTAMP) - s.admittime)), o.chartdate, o.seq_num DESC LIMIT 1) m
  ON s.admittime IS NOT NULL"""

    def integer(expr: str) -> str:
        part = f"trim({expr}, {_TRIM})"
        return f"CASE WHEN regexp_full_match({part}, '[+-]?[0-9]+') THEN TRY_CAST({part} AS INTEGER) END"

    return f"""
WITH stays AS ({stays}),
bmi AS ({nearest('BMI (kg/m2)')}), bp AS ({nearest('Blood Pressure')}),
nd AS (SELECT hadm_id, count(seq_num) AS n FROM diagnoses_icd GROUP BY hadm_id),
nm AS (SELECT hadm_id, count(*) AS n FROM prescriptions WHERE hadm_id IS NOT NULL GROUP BY hadm_id)
SELECT s.*, nd.n AS comorbs, {_number_sql('bmi.result_value')} AS bmi,
  {integer("split_part(bp.result_value, '/', 1)")} AS bp_systolic,
  {integer("split_part(bp.result_value, '/', 2)")} AS bp_diastolic, coalesce(nm.n, 0) AS presc_meds
FROM stays s JOIN bmi ON s.hadm_id = bmi.hadm_id JOIN bp ON s.hadm_id = bp.hadm_id
LEFT JOIN nd ON s.hadm_id = nd.hadm_id LEFT JOIN nm ON s.hadm_id = nm.hadm_id
"""


MORTALITY_STUDY_SQL = f"""
SELECT subject_id, hadm_id, age, gender, admission_type, admission_location, insurance, ethnicity, marital_status,
  los_hours, comorbs, bmi, bp_systolic, bp_diastolic, presc_meds,
  CASE WHEN dod IS NULL OR hospital_expire_flag = 0 THEN 0 WHEN hospital_expire_flag = 1 THEN 1 END AS target
FROM ({_study_features_sql(_patient_info_sql(False))})
WHERE bmi IS NOT NULL AND bp_systolic IS NOT NULL AND bp_diastolic IS NOT NULL
"""

READMISSION_COHORT_SQL = f"""
WITH info AS ({_patient_info_sql(True)}),
o AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS rn,
  count(*) OVER (PARTITION BY subject_id) AS n FROM info),
f AS (SELECT subject_id, dischtime AS fd FROM o WHERE rn = 1),
c AS (SELECT f.subject_id, coalesce(bool_or(o.admittime > f.fd AND o.admittime <= f.fd + INTERVAL 14 DAY), false)
  AS is_case FROM f JOIN o ON f.subject_id = o.subject_id GROUP BY f.subject_id),
firsts AS (SELECT o.*, CASE WHEN o.n > 1 AND c.is_case THEN 1 ELSE 0 END AS target FROM o
  JOIN c ON o.subject_id = c.subject_id WHERE o.rn = 1)
SELECT subject_id, hadm_id, target, age, los_hours, comorbs, bmi, bp_systolic, bp_diastolic, presc_meds
FROM ({_study_features_sql('SELECT * FROM firsts')})
"""


def attach_patient_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The converted-code cohort with patient demographics, adults with a known band."""
    t = Tables(spark, data_dir)
    visits = cohorts.converted_code_cohort(t.diagnoses_icd, t.icd_crosswalk, t.admissions, "I50", True)
    return cohorts.attach_patient_info(visits, t.patients)


def mortality_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned mortality model's study table."""
    t = Tables(spark, data_dir)
    return cohorts.mortality_study_table(t.diagnoses_icd, t.icd_crosswalk, t.admissions, t.patients, t.omr,
                                         t.prescriptions)


def readmission_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """First cohort stays labelled by 14-day readmission, with features."""
    t = Tables(spark, data_dir)
    return cohorts.readmission_cohort(t.diagnoses_icd, t.icd_crosswalk, t.admissions, t.patients, t.omr,
                                      t.prescriptions)


def cohort_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-case, model-ready heart-failure table with the death label."""
    return cohorts.cohort_feature_matrix(materialize(cohort_of(spark, data_dir), "cohort"))


def disease_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult stays and patients for each of I50, I25, N18 and J44."""
    t = Tables(spark, data_dir)
    return cohorts.disease_cohort_sizes(t.diagnoses_icd, t.icd_crosswalk, t.patients)


DISEASE_COHORT_SIZES_SQL = """
WITH codes(icd_code) AS (VALUES ('I50'), ('I25'), ('N18'), ('J44')),
sets AS (SELECT DISTINCT c.icd_code, x.code FROM codes c JOIN (
    SELECT substr(icd9cm, 1, 3) AS code, substr(icd10cm, 1, 3) AS root10 FROM icd_crosswalk
    UNION ALL SELECT substr(icd10cm, 1, 3), substr(icd10cm, 1, 3) FROM icd_crosswalk) x
  ON starts_with(x.root10, c.icd_code) WHERE x.code IS NOT NULL),
stays AS (SELECT DISTINCT s.icd_code, d.subject_id, d.hadm_id FROM diagnoses_icd d
  JOIN sets s ON substr(d.icd_code, 1, 3) = s.code WHERE d.subject_id IS NOT NULL AND d.hadm_id IS NOT NULL)
SELECT icd_code, count(*) AS n_stays, count(DISTINCT subject_id) AS n_patients FROM stays
WHERE subject_id IN (SELECT subject_id FROM patients WHERE anchor_age >= 18) GROUP BY icd_code
"""


READMISSION_GAPS = (7, 14, 30)
DISEASE_CODES = ("I50", "I25", "N18", "J44")


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each disease's stays followed by another admission of the same patient
    within 7, 14 and 30 days of discharge, to compare gaps before choosing one.

    Each admission's next admission (strictly after its discharge) is found once by a
    forward as-of join over all admissions; disease stays come from the crosswalk-expanded
    code sets of all codes in one pass, as in ``disease_cohort_sizes``.
    """
    t = Tables(spark, data_dir)
    adm = t.admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    nxt = asof_join(adm, adm.select("subject_id", F.col("admittime").alias("__next")), "dischtime", "__next",
                    by=["subject_id"], direction="forward", allow_exact_matches=False)
    days = (F.timestamp_diff("MICROSECOND", F.col("dischtime"), F.col("__next")) / 86_400e6).alias("days")
    gaps = nxt.select("hadm_id", days)
    sets = [expand_code_set(t.icd_crosswalk, c).select(F.lit(c).alias("__disease"), F.col("code").alias("__code"))
            for c in DISEASE_CODES]
    code_map = reduce(lambda a, b: a.unionByName(b), sets).distinct()
    stays = t.diagnoses_icd.join(code_map, F.substring("icd_code", 1, 3) == F.col("__code"), "inner").select(
        F.col("__disease").alias("icd_code"), "hadm_id").filter(F.col("hadm_id").isNotNull()).distinct()
    stays = stays.join(gaps, "hadm_id", "inner")
    per_gap = F.explode(F.array(*[F.lit(g) for g in READMISSION_GAPS])).alias("gap_days")
    flagged = stays.select("icd_code", per_gap, "days")
    out = flagged.groupBy("icd_code", "gap_days").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count_if(F.col("days") <= F.col("gap_days")).alias("n_readmitted"),
    )
    return out.withColumn("rate", F.col("n_readmitted") / F.col("n_stays"))


READMISSION_RATES_SQL = """
WITH codes(icd_code) AS (VALUES ('I50'), ('I25'), ('N18'), ('J44')),
sets AS (SELECT DISTINCT c.icd_code, x.code FROM codes c JOIN (
    SELECT substr(icd9cm, 1, 3) AS code, substr(icd10cm, 1, 3) AS root10 FROM icd_crosswalk
    UNION ALL SELECT substr(icd10cm, 1, 3), substr(icd10cm, 1, 3) FROM icd_crosswalk) x
  ON starts_with(x.root10, c.icd_code) WHERE x.code IS NOT NULL),
stays AS (SELECT DISTINCT s.icd_code, d.hadm_id FROM diagnoses_icd d JOIN sets s ON substr(d.icd_code, 1, 3) = s.code
  WHERE d.hadm_id IS NOT NULL),
nxt AS (SELECT a.hadm_id, (SELECT min(b.admittime) FROM admissions b WHERE b.subject_id = a.subject_id
  AND b.admittime > a.dischtime) AS next_admit, a.dischtime FROM admissions a),
g(gap_days) AS (VALUES (7), (14), (30))
SELECT s.icd_code, g.gap_days, count(*) AS n_stays,
  count(*) FILTER (WHERE epoch_us(n.next_admit - n.dischtime) / 86400e6 <= g.gap_days) AS n_readmitted,
  count(*) FILTER (WHERE epoch_us(n.next_admit - n.dischtime) / 86400e6 <= g.gap_days) / count(*) AS rate
FROM stays s JOIN nxt n ON s.hadm_id = n.hadm_id CROSS JOIN g GROUP BY s.icd_code, g.gap_days
"""


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays left after each cohort step, per disease code: carrying the code
    (crosswalk-expanded roots), adult patient, admission found, and nearest BMI and
    blood pressure both present. Explains where a cohort's size comes from.

    All codes share one pass over the diagnoses and one nearest-vitals lookup on the
    distinct stays of all codes.
    """
    t = Tables(spark, data_dir)
    sets = [expand_code_set(t.icd_crosswalk, c).select(F.lit(c).alias("__disease"), F.col("code").alias("__code"))
            for c in DISEASE_CODES]
    code_map = reduce(lambda a, b: a.unionByName(b), sets).distinct()
    stays = t.diagnoses_icd.join(code_map, F.substring("icd_code", 1, 3) == F.col("__code"), "inner").select(
        F.col("__disease").alias("icd_code"), "subject_id", "hadm_id")
    stays = stays.filter(F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull()).distinct()
    adults = t.patients.filter(F.col("anchor_age") >= 18).select("subject_id", F.lit(True).alias("__adult"))
    stays = stays.join(adults, "subject_id", "left")
    stays = stays.join(t.admissions.select("subject_id", "hadm_id", "admittime"), ["subject_id", "hadm_id"], "left")
    vitals = closest_vitals(stays.select("subject_id", "hadm_id", "admittime").distinct(), t.omr, exact=False)
    stays = stays.join(vitals.select("subject_id", "hadm_id", "bmi", "bp_systolic", "bp_diastolic"),
                       ["subject_id", "hadm_id"], "left")
    adult = F.coalesce(F.col("__adult"), F.lit(False))
    admitted = adult & F.col("admittime").isNotNull()
    complete = admitted & F.col("bmi").isNotNull() & F.col("bp_systolic").isNotNull() & F.col("bp_diastolic").isNotNull()
    return stays.groupBy("icd_code").agg(
        F.count(F.lit(1)).alias("n_code_stays"),
        F.count_if(adult).alias("n_adult_stays"),
        F.count_if(admitted).alias("n_admitted_stays"),
        F.count_if(complete).alias("n_complete_vitals_stays"),
    )


COHORT_ATTRITION_SQL = f"""
WITH codes(icd_code) AS (VALUES ('I50'), ('I25'), ('N18'), ('J44')),
sets AS (SELECT DISTINCT c.icd_code, x.code FROM codes c JOIN (
    SELECT substr(icd9cm, 1, 3) AS code, substr(icd10cm, 1, 3) AS root10 FROM icd_crosswalk
    UNION ALL SELECT substr(icd10cm, 1, 3), substr(icd10cm, 1, 3) FROM icd_crosswalk) x
  ON starts_with(x.root10, c.icd_code) WHERE x.code IS NOT NULL),
s AS (SELECT DISTINCT s.icd_code, d.subject_id, d.hadm_id FROM diagnoses_icd d JOIN sets s
  ON substr(d.icd_code, 1, 3) = s.code WHERE d.subject_id IS NOT NULL AND d.hadm_id IS NOT NULL),
v AS (SELECT s.*, p.subject_id IS NOT NULL AS adult, a.admittime FROM s
  LEFT JOIN (SELECT subject_id FROM patients WHERE anchor_age >= 18) p ON s.subject_id = p.subject_id
  LEFT JOIN admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id),
bmi AS ({_nearest_sql('BMI')}),
bp AS ({_nearest_sql('Blood Pressure')}),
w AS (SELECT v.icd_code, v.adult, v.admittime, {_number_sql('bmi.result_value')} AS bmi,
  {_number_sql("split_part(bp.result_value, '/', 1)")} AS sys,
  {_number_sql("split_part(bp.result_value, '/', 2)")} AS dia
  FROM v JOIN bmi ON v.hadm_id = bmi.hadm_id AND v.icd_code = bmi.icd_code
  JOIN bp ON v.hadm_id = bp.hadm_id AND v.icd_code = bp.icd_code)
SELECT icd_code, count(*) AS n_code_stays, count(*) FILTER (WHERE adult) AS n_adult_stays,
  count(*) FILTER (WHERE adult AND admittime IS NOT NULL) AS n_admitted_stays,
  count(*) FILTER (WHERE adult AND admittime IS NOT NULL AND bmi IS NOT NULL AND sys IS NOT NULL
    AND dia IS NOT NULL) AS n_complete_vitals_stays
FROM w GROUP BY icd_code
"""
