"""Single-step jobs over the clinical tables: each reads the tables it needs from a data
folder and applies one operator. The SQL constants state the same results for DuckDB
over views named after the tables, and serve as the tests' reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, day_ordinal
from cohortkit.operators import cohort as cohort_ops
from cohortkit.operators import relational as rel
from cohortkit.operators.omop import with_surrogate_id
from cohortkit.operators.temporal import length_of_stay as stay_length
from cohortkit.session import Tables


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per insurance value: the non-NULL subject ids of each insurance group."""
    return rel.count_by(Tables(spark, data_dir).admissions, "insurance", "n_stays")


STAYS_PER_INSURANCE_SQL = """
SELECT insurance, count(subject_id) AS n_stays FROM admissions WHERE insurance IS NOT NULL GROUP BY insurance
"""


def diagnosis_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay with its number of billed diagnoses (NULL when none)."""
    t = Tables(spark, data_dir)
    return cohort_ops.diagnosis_count(t.admissions.select("hadm_id"), t.diagnoses_icd)


DIAGNOSES_PER_STAY_SQL = """
SELECT a.hadm_id, d.n AS n_diagnoses FROM admissions a
LEFT JOIN (SELECT hadm_id, count(seq_num) AS n FROM diagnoses_icd GROUP BY hadm_id) d ON a.hadm_id = d.hadm_id
"""


def medication_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay with its number of prescription rows, NULL and 0 when none."""
    t = Tables(spark, data_dir)
    return cohort_ops.medication_count(t.admissions.select("hadm_id"), t.prescriptions, zero_col="presc_meds")


PRESCRIPTIONS_PER_STAY_SQL = """
SELECT a.hadm_id, p.n AS n_medications, coalesce(p.n, 0) AS presc_meds FROM admissions a
LEFT JOIN (SELECT hadm_id, count(*) AS n FROM prescriptions WHERE hadm_id IS NOT NULL GROUP BY hadm_id) p
ON a.hadm_id = p.hadm_id
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (patient, stay) pairs that have prescriptions."""
    return rel.distinct_keys(Tables(spark, data_dir).prescriptions, ["subject_id", "hadm_id"])


PRESCRIBED_STAYS_SQL = """
SELECT DISTINCT subject_id, hadm_id FROM prescriptions WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
"""


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per (admission type, insurance) pair, long form."""
    return rel.contingency_table(Tables(spark, data_dir).admissions, "admission_type", "insurance")


TYPE_BY_INSURANCE_SQL = """
SELECT admission_type, insurance, count(*) AS n FROM admissions GROUP BY admission_type, insurance
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per in-hospital death label and the number of labels."""
    return rel.class_counts(Tables(spark, data_dir).admissions, "hospital_expire_flag")


LABEL_COUNTS_SQL = """
SELECT hospital_expire_flag AS label, count(*) AS n,
       (SELECT count(DISTINCT hospital_expire_flag) FROM admissions) AS n_labels
FROM admissions WHERE hospital_expire_flag IS NOT NULL GROUP BY hospital_expire_flag
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A listed subset of admission columns in list order, skipping absent names."""
    return rel.select_features(Tables(spark, data_dir).admissions,
                               ["hadm_id", "race", "ethnicity", "insurance", "admittime"], ignore_missing=True)


SELECTED_ADMISSION_COLUMNS_SQL = "SELECT hadm_id, race, insurance, admittime FROM admissions"


def rename_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions with race renamed ethnicity and language dropped."""
    return rel.rename_drop(Tables(spark, data_dir).admissions, {"race": "ethnicity"}, ["language"])


RENAMED_ADMISSIONS_SQL = """
SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admission_location,
       discharge_location, insurance, marital_status, race AS ethnicity, hospital_expire_flag FROM admissions
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic visits without any NULL or NaN cell."""
    return rel.drop_missing(Tables(spark, data_dir).synthetic_visits)


COMPLETE_SYNTHETIC_VISITS_SQL = """
SELECT * FROM synthetic_visits WHERE synth_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
AND admission_type IS NOT NULL AND admission_location IS NOT NULL AND insurance IS NOT NULL AND race IS NOT NULL
AND marital_status IS NOT NULL AND bmi IS NOT NULL AND NOT isnan(bmi) AND bp_systolic IS NOT NULL
AND NOT isnan(bp_systolic) AND bp_diastolic IS NOT NULL AND NOT isnan(bp_diastolic) AND n_diagnoses IS NOT NULL
AND n_medications IS NOT NULL AND los_hours IS NOT NULL AND NOT isnan(los_hours) AND hospital_expire_flag IS NOT NULL
"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of adult patients who survived the stay."""
    t = Tables(spark, data_dir)
    joined = t.admissions.join(t.patients.select("subject_id", "anchor_age"), "subject_id", "inner")
    kept = rel.filter_rows(joined, (col("anchor_age") >= 18) & (col("hospital_expire_flag") == 0))
    return kept.select("subject_id", "hadm_id", "anchor_age", "hospital_expire_flag")


ADULT_SURVIVOR_STAYS_SQL = """
SELECT a.subject_id, a.hadm_id, p.anchor_age, a.hospital_expire_flag FROM admissions a
JOIN patients p ON a.subject_id = p.subject_id WHERE p.anchor_age >= 18 AND a.hospital_expire_flag = 0
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-missing count of every prescriptions column."""
    return rel.profile_columns(Tables(spark, data_dir).prescriptions)


def merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses inner-joined to their admission's patient id and admission time."""
    t = Tables(spark, data_dir)
    return rel.merge(t.diagnoses_icd, t.admissions.select("subject_id", "hadm_id", "admittime"), "hadm_id", "inner")


DIAGNOSES_WITH_ADMISSION_SQL = """
SELECT d.subject_id AS subject_id_x, d.hadm_id, d.seq_num, d.icd_code, d.icd_version,
       a.subject_id AS subject_id_y, a.admittime
FROM diagnoses_icd d JOIN admissions a ON d.hadm_id IS NOT DISTINCT FROM a.hadm_id
"""


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription rows of heart-failure stays (codes starting I50 or 428)."""
    t = Tables(spark, data_dir)
    stays = t.diagnoses_icd.filter(F.substring("icd_code", 1, 3).isin("I50", "428")).select("hadm_id")
    return rel.semi_join(t.prescriptions, stays, "hadm_id")


HEART_FAILURE_PRESCRIPTIONS_SQL = """
SELECT * FROM prescriptions p WHERE p.hadm_id IN
  (SELECT hadm_id FROM diagnoses_icd WHERE substr(icd_code, 1, 3) IN ('I50', '428'))
"""


def extract_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows named BMI..., with the value column renamed BMI."""
    return rel.extract_measurement(Tables(spark, data_dir).omr, "BMI", "startswith")


BMI_ROWS_SQL = """
SELECT subject_id, chartdate, seq_num, result_value AS "BMI" FROM omr WHERE starts_with(result_name, 'BMI')
"""


def find_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (patient, stay) with a diagnosis code starting I50 or 428."""
    return rel.find_unique_ids(Tables(spark, data_dir).diagnoses_icd, ["I50", "428"], "icd_code",
                               ["subject_id", "hadm_id"], match_on_first=3)


HEART_FAILURE_STAYS_SQL = """
SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
WHERE substr(icd_code, 1, 3) IN ('I50', '428') AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic visits with age as double, diagnosis count as int and hours as bigint."""
    sv = Tables(spark, data_dir).synthetic_visits.select("synth_id", "age", "n_diagnoses", "los_hours")
    return rel.cast_columns(sv, {"age": "double", "n_diagnoses": "int", "los_hours": "bigint"})


CAST_SYNTHETIC_SQL = """
SELECT synth_id, CAST(age AS DOUBLE) AS age, CAST(n_diagnoses AS INTEGER) AS n_diagnoses,
       CAST(trunc(los_hours) AS BIGINT) AS los_hours FROM synthetic_visits
"""


def to_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement values read leniently as numbers."""
    return rel.to_numeric(Tables(spark, data_dir).omr, ["result_value"])


NUMERIC_MEASUREMENTS_SQL = r"""
SELECT subject_id, chartdate, seq_num, result_name,
  CASE WHEN regexp_full_match(trim(result_value, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(result_value, E' \t\n\r') AS DOUBLE) END AS result_value
FROM omr
"""


def combine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pulse pressure of synthetic visits: systolic minus diastolic."""
    sv = Tables(spark, data_dir).synthetic_visits.select("synth_id", "bp_systolic", "bp_diastolic")
    return rel.combine_features(sv, "bp_systolic", "bp_diastolic", "subtract")


PULSE_PRESSURE_SQL = """
SELECT synth_id, bp_systolic, bp_diastolic, bp_systolic - bp_diastolic AS bp_systolic_subtract_bp_diastolic
FROM synthetic_visits
"""


def expand_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood pressure readings split on '/' into numbered text columns."""
    bp = Tables(spark, data_dir).omr.filter(col("result_name") == "Blood Pressure")
    return rel.expand_feature(bp, "result_value", "/")


def date_to_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission and discharge times as fractional Gregorian day ordinals."""
    adm = Tables(spark, data_dir).admissions
    return adm.select("hadm_id", day_ordinal(col("admittime")).alias("admittime"),
                      day_ordinal(col("dischtime")).alias("dischtime"))


STAY_DAY_ORDINALS_SQL = """
SELECT hadm_id,
  (date_diff('day', DATE '1970-01-01', CAST(admittime AS DATE)) + 719163)
    + epoch_us(admittime - CAST(CAST(admittime AS DATE) AS TIMESTAMP)) / 86400e6 AS admittime,
  (date_diff('day', DATE '1970-01-01', CAST(dischtime AS DATE)) + 719163)
    + epoch_us(dischtime - CAST(CAST(dischtime AS DATE) AS TIMESTAMP)) / 86400e6 AS dischtime
FROM admissions
"""


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay length as an interval, in hours and in hours rounded half up."""
    adm = Tables(spark, data_dir).admissions
    out = stay_length(adm)
    return out.select("hadm_id", "los", "los_hours", (col("los_hours") + 0.5).cast("long").alias("los_hours_rounded"))


STAY_LENGTH_SQL = """
SELECT hadm_id, dischtime - admittime AS los, epoch_us(dischtime - admittime) / 3600e6 AS los_hours,
  CAST(trunc(epoch_us(dischtime - admittime) / 3600e6 + 0.5) AS BIGINT) AS los_hours_rounded FROM admissions
"""


def derive_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of birth, earliest valid year and age of every patient."""
    p = cohort_ops.derive_demographics(Tables(spark, data_dir).patients)
    return p.select("subject_id", "gender", "age", "anchor_year", "anchor_year_group", "dod", "yob", "min_valid_year")


DEMOGRAPHICS_SQL = """
SELECT subject_id, gender, anchor_age AS age, anchor_year, anchor_year_group, dod, anchor_year - anchor_age AS yob,
  anchor_year + 2019 - TRY_CAST(right(anchor_year_group, 4) AS INTEGER) AS min_valid_year FROM patients
"""


def parse_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric BMI and blood pressure values from measurement rows."""
    return cohort_ops.parse_vitals(Tables(spark, data_dir).omr)


PARSED_VITALS_SQL = r"""
WITH r AS (
  SELECT subject_id, chartdate, result_name, result_value,
    CASE WHEN starts_with(result_name, 'BMI') THEN 'bmi' ELSE 'bp' END AS kind,
    string_split(result_value, '/') AS parts FROM omr
  WHERE starts_with(result_name, 'BMI') OR starts_with(result_name, 'Blood Pressure')),
num AS (SELECT *, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?' AS pat FROM r)
SELECT subject_id, chartdate, kind,
  CASE WHEN kind = 'bmi' AND regexp_full_match(trim(result_value, E' \t\n\r'), pat)
       THEN CAST(trim(result_value, E' \t\n\r') AS DOUBLE) END AS bmi,
  CASE WHEN kind = 'bp' AND regexp_full_match(trim(parts[1], E' \t\n\r'), pat)
       THEN CAST(trim(parts[1], E' \t\n\r') AS DOUBLE) END AS bp_systolic,
  CASE WHEN kind = 'bp' AND len(parts) >= 2 AND regexp_full_match(trim(parts[2], E' \t\n\r'), pat)
       THEN CAST(trim(parts[2], E' \t\n\r') AS DOUBLE) END AS bp_diastolic
FROM num
"""


def mortality_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-hospital death labels of each stay by the current and the older rule."""
    t = Tables(spark, data_dir)
    joined = t.admissions.join(t.patients.select("subject_id", "dod"), "subject_id", "left")
    return cohort_ops.mortality_label(joined).select("hadm_id", "label", "label_old")


DEATH_LABELS_SQL = """
SELECT a.hadm_id, CASE WHEN a.hospital_expire_flag = 1 THEN 1 ELSE 0 END AS label,
  CASE WHEN p.dod IS NULL OR a.hospital_expire_flag = 0 THEN 0 WHEN a.hospital_expire_flag = 1 THEN 1 END AS label_old
FROM admissions a LEFT JOIN patients p ON a.subject_id = p.subject_id
"""


def sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stays by patient, admission time and stay id."""
    return rel.sort_limit(Tables(spark, data_dir).admissions, ["subject_id", "admittime", "hadm_id"], 5)


FIRST_FIVE_STAYS_SQL = """
SELECT * FROM admissions ORDER BY subject_id ASC NULLS LAST, admittime ASC NULLS LAST, hadm_id ASC NULLS LAST LIMIT 5
"""


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real stays and synthetic visits in one table, tagged with their source."""
    t = Tables(spark, data_dir)
    real = t.admissions.select("hadm_id", "admission_type", "insurance", "race", "marital_status",
                               "hospital_expire_flag")
    return rel.union_labelled({"real": real, "synthetic": t.synthetic_visits})


REAL_AND_SYNTHETIC_SQL = """
SELECT 'real' AS source, hadm_id, admission_type, insurance, race, marital_status, hospital_expire_flag,
  NULL::BIGINT AS synth_id, NULL::INTEGER AS age, NULL::VARCHAR AS gender, NULL::VARCHAR AS admission_location,
  NULL::DOUBLE AS bmi, NULL::DOUBLE AS bp_systolic, NULL::DOUBLE AS bp_diastolic, NULL::BIGINT AS n_diagnoses,
  NULL::BIGINT AS n_medications, NULL::DOUBLE AS los_hours FROM admissions
UNION ALL
SELECT 'synthetic', NULL, admission_type, insurance, race, marital_status, hospital_expire_flag, synth_id, age, gender,
  admission_location, bmi, bp_systolic, bp_diastolic, n_diagnoses, n_medications, los_hours FROM synthetic_visits
"""


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement row with an id that belongs to its natural key alone."""
    omr = Tables(spark, data_dir).omr
    key = ["subject_id", "chartdate", "result_name", "seq_num"]
    return with_surrogate_id(omr.select(*key), key, "row_id")
