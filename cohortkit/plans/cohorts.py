"""Cohort plans: from raw clinical tables to one row per selected hospital stay.

Each plan is one lazy Catalyst plan over the input DataFrames; dictionary-sized inputs
(code sets, crosswalk lookups) are broadcast, everything else is joined on stay or
patient ids and aggregated before it is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, first_chars
from cohortkit.operators import cohort as ops
from cohortkit.operators.codes import expand_code_set, standardize_codes
from cohortkit.operators.encoding import auto_encode
from cohortkit.operators.relational import drop_missing
from cohortkit.operators.temporal import length_of_stay, readmission_partition

PATIENT_COLUMNS = ["gender", "age", "anchor_year", "anchor_year_group", "dod", "yob", "min_valid_year"]

# Columns of the cohort kept for modelling, and the label they predict.
MODEL_COLUMNS = [
    "age", "bmi", "admission_type", "admission_location", "insurance", "race", "marital_status", "gender",
    "n_diagnoses", "n_medications", "los_hours", "bp_systolic", "bp_diastolic", "hospital_expire_flag",
]


def cohort_stays(diagnoses: DataFrame, crosswalk: DataFrame, icd_code: str = "I50", root: bool = True) -> DataFrame:
    """Distinct ``(subject_id, hadm_id)`` having a diagnosis in the code set of ``icd_code``.

    The code set (both code versions of the crosswalk lines whose ICD-10 code starts with
    the prefix) is bounded by the coding system, so it is broadcast; the diagnosis version
    is ignored and, with ``root``, codes compare on their first 3 characters.
    """
    codes = expand_code_set(crosswalk, icd_code, root).select(F.col("code").alias("__code")).distinct()
    key = first_chars(col("icd_code"), 3 if root else 0)
    hits = diagnoses.join(codes, key == F.col("__code"), "left_semi")
    return (
        hits.filter(col("subject_id").isNotNull() & col("hadm_id").isNotNull())
        .select("subject_id", "hadm_id")
        .distinct()
    )


# Feature groups of a cohort that a study can switch on or off.
FEATURE_GROUPS = ("demographics", "admissions", "diagnosis_count", "measurements", "medication_count")


def build_cohort(
    diagnoses: DataFrame,
    crosswalk: DataFrame,
    patients: DataFrame | None = None,
    admissions: DataFrame | None = None,
    omr: DataFrame | None = None,
    prescriptions: DataFrame | None = None,
    icd_code: str = "I50",
    root: bool = True,
    min_age: int = 18,
    groups=FEATURE_GROUPS,
) -> DataFrame:
    """Stays carrying ``icd_code`` with the chosen feature ``groups``: demographics (which
    also keeps only patients of ``min_age`` or more), the admission with its length, the
    diagnosis count, the BMI and blood pressure nearest to admission, and the medication
    count. Tables of groups left out are not read. Measurements need admissions."""
    groups = set(groups)
    if groups - set(FEATURE_GROUPS):
        raise ValueError(f"unknown feature groups: {sorted(groups - set(FEATURE_GROUPS))}")
    if "measurements" in groups and "admissions" not in groups:
        raise ValueError("measurements are matched by admission time, so they need the admissions group")
    visits = cohort_stays(diagnoses, crosswalk, icd_code, root)
    order = ["subject_id", "hadm_id"]
    if "demographics" in groups:
        demo = ops.derive_demographics(patients).select("subject_id", *PATIENT_COLUMNS)
        visits = visits.join(demo, "subject_id", "inner").filter(col("age") >= min_age)
        order += PATIENT_COLUMNS
    if "admissions" in groups:
        visits = visits.join(length_of_stay(admissions), ["subject_id", "hadm_id"], "left")
        order += [c for c in admissions.columns if c not in ("subject_id", "hadm_id")] + ["los", "los_hours"]
    if "diagnosis_count" in groups:
        visits = ops.diagnosis_count(visits, diagnoses)
        order += ["n_diagnoses"]
    if "measurements" in groups:
        visits = ops.closest_vitals(visits, omr, exact=False, dates=True)
        order += ["chartdate_x", "bmi", "chartdate_y", "bp_systolic", "bp_diastolic"]
    if "medication_count" in groups:
        visits = ops.medication_count(visits, prescriptions)
        order += ["n_medications"]
    return visits.select(*order)


def converted_code_cohort(
    diagnoses: DataFrame,
    crosswalk: DataFrame,
    admissions: DataFrame,
    disease_label: str = "I50",
    filter_deaths: bool = True,
) -> DataFrame:
    """Admissions of stays with a diagnosis whose converted ICD-10 root contains
    ``disease_label``, with ``los`` and ``los_hours`` rounded half up; survivors only when
    ``filter_deaths``."""
    converted = standardize_codes(diagnoses, crosswalk)
    selected = converted.filter(col("root").contains(disease_label)).select("hadm_id")
    kept = admissions.join(selected, "hadm_id", "left_semi")
    if filter_deaths:
        kept = kept.filter(col("hospital_expire_flag") == 0)
    return length_of_stay(kept, rounded=True).select(*admissions.columns, "los", "los_hours")


def attach_patient_info(visits: DataFrame, patients: DataFrame, version: str = "2.0", min_age: int = 18) -> DataFrame:
    """Join demographics to stays; keep adults whose anchor year band is known. From
    dataset version 2.0 on, ``race`` is called ``ethnicity``."""
    if float(version) >= 2.0 and "race" in visits.columns:
        visits = visits.withColumnRenamed("race", "ethnicity")
    demo = ops.derive_demographics(patients)
    joined = visits.join(demo, "subject_id", "inner")
    joined = joined.filter((col("age") >= min_age) & col("min_valid_year").isNotNull())
    return joined.select(
        "subject_id", "hadm_id", "admittime", "dischtime", "los", "los_hours", "admission_type",
        "admission_location", "discharge_location", "insurance", "ethnicity", "marital_status",
        "hospital_expire_flag", "anchor_year", "anchor_age", "yob", "min_valid_year", "dod", "gender", "age",
    )


def study_features(stays: DataFrame, diagnoses: DataFrame, omr: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Attach ``comorbs`` (diagnosis count), the exact-name BMI and integer pressures
    closest to admission, and ``presc_meds`` (0 when none)."""
    out = ops.diagnosis_count(stays, diagnoses, out_col="comorbs")
    out = ops.closest_vitals(out, omr, exact=True, integer_pressure=True)
    return ops.medication_count(out, prescriptions, out_col="__n_med", zero_col="presc_meds").drop("__n_med")


def mortality_study_table(
    diagnoses: DataFrame, crosswalk: DataFrame, admissions: DataFrame, patients: DataFrame,
    omr: DataFrame, prescriptions: DataFrame, disease_label: str = "I50",
) -> DataFrame:
    """Converted-code cohort (deaths kept) with demographics and study features, complete
    in the vitals, labelled by the date-of-death rule."""
    visits = attach_patient_info(converted_code_cohort(diagnoses, crosswalk, admissions, disease_label, False), patients)
    feats = study_features(visits, diagnoses, omr, prescriptions)
    feats = drop_missing(feats, ["bmi", "bp_systolic", "bp_diastolic"])
    feats = ops.mortality_label(feats).withColumn("target", col("label_old"))
    return feats.select(
        "subject_id", "hadm_id", "age", "gender", "admission_type", "admission_location", "insurance", "ethnicity",
        "marital_status", "los_hours", "comorbs", "bmi", "bp_systolic", "bp_diastolic", "presc_meds", "target",
    )


def readmission_cohort(
    diagnoses: DataFrame, crosswalk: DataFrame, admissions: DataFrame, patients: DataFrame,
    omr: DataFrame, prescriptions: DataFrame, disease_label: str = "I50", gap_days: int = 14,
) -> DataFrame:
    """First cohort stays labelled 1 (readmitted within ``gap_days``) or 0, with features."""
    visits = attach_patient_info(converted_code_cohort(diagnoses, crosswalk, admissions, disease_label, True), patients)
    parts = readmission_partition(visits, gap_days=gap_days)
    firsts = parts.filter(col("partition").isin("case", "control")).withColumn(
        "target", F.when(col("partition") == "case", F.lit(1)).otherwise(F.lit(0))
    )
    feats = study_features(firsts, diagnoses, omr, prescriptions)
    return feats.select(
        "subject_id", "hadm_id", "target", "age", "los_hours", "comorbs", "bmi", "bp_systolic", "bp_diastolic",
        "presc_meds",
    )


def cohort_feature_matrix(cohort: DataFrame, vocabulary: dict | None = None) -> DataFrame:
    """Complete-case model table: the modelling columns without NULLs, numeric ones as
    doubles, the others one-hot encoded over the values present, and ``label``."""
    kept = drop_missing(cohort.select("subject_id", "hadm_id", *MODEL_COLUMNS), MODEL_COLUMNS)
    kept = kept.withColumn("label", F.when(col("hospital_expire_flag") == 1, 1).otherwise(0).cast("int"))
    kept = kept.drop("hospital_expire_flag")
    features = [c for c in MODEL_COLUMNS if c != "hospital_expire_flag"]
    return auto_encode(kept, features, vocabulary=vocabulary, keep=["subject_id", "hadm_id"], tail=["label"])


def disease_cohort_sizes(
    diagnoses: DataFrame, crosswalk: DataFrame, patients: DataFrame, codes=("I50", "I25", "N18", "J44"),
    min_age: int = 18,
) -> DataFrame:
    """Adult stays and patients per disease code, all codes in one pass over diagnoses.

    The union of the code sets, tagged with their disease, is dictionary-sized and
    broadcast; a stay may count under several codes.
    """
    sets = [expand_code_set(crosswalk, c).select(F.lit(c).alias("__disease"), F.col("code").alias("__code"))
            for c in codes]
    code_map = reduce(lambda a, b: a.unionByName(b), sets).distinct()
    hits = diagnoses.join(code_map, F.substring(col("icd_code"), 1, 3) == F.col("__code"), "inner").select(
        F.col("__disease").alias("icd_code"), "subject_id", "hadm_id"
    )
    hits = hits.filter(col("subject_id").isNotNull() & col("hadm_id").isNotNull()).distinct()
    adults = patients.filter(col("anchor_age") >= min_age).select("subject_id")
    hits = hits.join(adults, "subject_id", "left_semi")
    return hits.groupBy("icd_code").agg(
        F.count(F.lit(1)).alias("n_stays"), F.count_distinct("subject_id").alias("n_patients")
    )
