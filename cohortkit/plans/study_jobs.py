"""Jobs of clinical studies: which diseases follow one another, how long patients live after
discharge, controls for those who died, and what goes with a death in hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import MICROS_PER_DAY, col, micros_between
from cohortkit.operators.imputation import impute
from cohortkit.operators.matching import match_controls
from cohortkit.operators.odds import odds_ratios
from cohortkit.operators.survival import kaplan_meier
from cohortkit.plans.cohort_jobs import HEART_FAILURE_COHORT_SQL, cohort_of
from cohortkit.plans.profile_jobs import with_disease_root
from cohortkit.plans.risk_jobs import CATEGORICAL, NUMERIC, adult_stays
from cohortkit.session import Tables, materialize, work_path

FOLLOW_UP_DAYS = 365
REPORTED_DAYS = (30, 90, 180, 365, 730, 1095)
VITALS = ["bmi", "bp_systolic", "bp_diastolic"]


def disease_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered pair of 3-character ICD-10 roots: how many patients first got the second
    after the first, how many the other way round, the median days between, and how much more
    often both occur in one patient than by chance.

    Patients are paired with themselves on their distinct roots, whose number the coding system
    bounds; each pair is made once and serves both orders.
    """
    t = Tables(spark, data_dir)
    times = t.admissions.groupBy("subject_id", "hadm_id").agg(F.min("admittime").alias("admittime"))
    coded = with_disease_root(t.diagnoses_icd, t.icd_crosswalk).filter("root IS NOT NULL").select("subject_id", "hadm_id", "root").distinct()
    onsets = coded.join(times, ["subject_id", "hadm_id"]).groupBy("subject_id", "root").agg(F.min("admittime").alias("onset"))
    onsets = materialize(onsets.filter("onset IS NOT NULL"), "onsets")
    patients = onsets.select("subject_id").distinct().count()
    having = onsets.groupBy("root").agg(F.count(F.lit(1)).cast("double").alias("n"))

    other = onsets.select("subject_id", F.col("root").alias("other"), F.col("onset").alias("other_onset"))
    days = micros_between(F.col("onset"), F.col("other_onset")) / F.lit(float(MICROS_PER_DAY))
    pairs = onsets.join(other, "subject_id").filter("root < other").select("root", "other", days.alias("days")).groupBy("root", "other").agg(
        F.count(F.lit(1)).alias("both"), F.count_if(F.col("days") > 0).alias("after"), F.count_if(F.col("days") < 0).alias("before"),
        F.median(F.when(F.col("days") > 0, F.col("days"))).alias("days_after"),
        F.median(F.when(F.col("days") < 0, -F.col("days"))).alias("days_before"))

    def ordered(first: str, second: str, forward: str, backward: str, median: str):
        return F.struct(F.col(first).alias("first_root"), F.col(second).alias("second_root"), F.col(forward).alias("n_forward"),
                        F.col(backward).alias("n_backward"), F.col(median).alias("median_days"))

    both_orders = F.explode(F.array(ordered("root", "other", "after", "before", "days_after"), ordered("other", "root", "before", "after", "days_before")))
    rows = pairs.select("both", both_orders.alias("p")).select("both", "p.*").filter("n_forward > 0")
    rows = rows.join(having.select(F.col("root").alias("first_root"), F.col("n").alias("n_first")), "first_root").join(
        having.select(F.col("root").alias("second_root"), F.col("n").alias("n_second")), "second_root")
    ratio = F.col("both") * F.lit(float(patients)) / (F.col("n_first") * F.col("n_second"))
    return rows.select("first_root", "second_root", "n_forward", "n_backward", "median_days", ratio.alias("ratio"))


DISEASE_TRAJECTORIES_SQL = """
WITH lookup AS (SELECT upper(trim(diagnosis_code)) AS k, arg_min_null(icd10cm, line_no) AS c FROM icd_crosswalk
  WHERE diagnosis_code IS NOT NULL GROUP BY ALL),
r AS (SELECT d.subject_id, d.hadm_id, nullif(substr(upper(trim(CASE WHEN d.icd_version = 9 THEN l.c ELSE d.icd_code END)), 1, 3), '') AS root
  FROM diagnoses_icd d LEFT JOIN lookup l ON d.icd_version = 9 AND upper(trim(d.icd_code)) = l.k),
o AS (SELECT r.subject_id, root, min(admittime) AS t FROM r JOIN admissions a ON r.subject_id = a.subject_id AND r.hadm_id = a.hadm_id
  WHERE root IS NOT NULL GROUP BY ALL HAVING t IS NOT NULL),
n AS (SELECT root, count(*) AS n FROM o GROUP BY root)
SELECT a.root AS first_root, b.root AS second_root, count(*) FILTER (a.t < b.t) AS n_forward, count(*) FILTER (b.t < a.t) AS n_backward,
  median(epoch_us(b.t - a.t) / 86400e6) FILTER (a.t < b.t) AS median_days,
  count(*) * (SELECT count(DISTINCT subject_id) FROM o) / (any_value(f.n) * any_value(s.n)) AS ratio
FROM o a JOIN o b ON a.subject_id = b.subject_id AND a.root <> b.root JOIN n f ON f.root = a.root JOIN n s ON s.root = b.root
GROUP BY a.root, b.root HAVING n_forward > 0
"""


def survival_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival of heart-failure patients by gender, from 30 days to three years after they
    first left hospital alive. Deaths are known until a year after a patient's last discharge
    of any kind; later ones don't count, and the patient is lost to follow-up on that day."""
    stays = cohort_of(spark, data_dir, groups=("demographics", "admissions")).filter("dischtime IS NOT NULL AND hospital_expire_flag = 0")
    first = stays.groupBy("subject_id").agg(F.min_by(F.struct("gender", "dod", "dischtime"), F.struct("admittime", "hadm_id")).alias("s"))
    last = Tables(spark, data_dir).admissions.groupBy("subject_id").agg(F.max("dischtime").cast("date").alias("last"))
    followed = first.select("subject_id", "s.*").join(last, "subject_id")
    start, end, death = F.col("dischtime").cast("date"), F.date_add("last", FOLLOW_UP_DAYS), F.col("dod").cast("date")
    died = F.coalesce(death <= end, F.lit(False))
    rows = followed.filter(death.isNull() | (death >= start)).select(
        "gender", F.datediff(F.when(died, death).otherwise(end), start).alias("time"), died.alias("died"))
    return kaplan_meier(rows, "gender", "time", "died", REPORTED_DAYS)


SURVIVAL_AFTER_DISCHARGE_SQL = f"""
WITH s AS (SELECT subject_id, gender, CAST(dod AS DATE) AS dod, CAST(dischtime AS DATE) AS day0 FROM ({HEART_FAILURE_COHORT_SQL})
  WHERE dischtime IS NOT NULL AND hospital_expire_flag = 0
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) = 1),
l AS (SELECT subject_id, CAST(max(dischtime) AS DATE) + {FOLLOW_UP_DAYS} AS known FROM admissions GROUP BY subject_id),
p AS (SELECT gender, coalesce(dod <= known, false) AS died, CASE WHEN dod <= known THEN dod ELSE known END - day0 AS t
  FROM s JOIN l ON s.subject_id = l.subject_id WHERE dod IS NULL OR dod >= day0),
c AS (SELECT a.gender, a.t, 1 - count(*) FILTER (a.died) / (SELECT count(*) FROM p b WHERE b.gender IS NOT DISTINCT FROM a.gender AND b.t >= a.t) AS f
  FROM p a GROUP BY a.gender, a.t)
SELECT gender, day, count(*) AS n_patients, count(*) FILTER (t >= day) AS at_risk, count(*) FILTER (died AND t <= day) AS deaths,
  coalesce((SELECT product(f) FROM c WHERE c.gender IS NOT DISTINCT FROM p.gender AND c.t <= day), 1) AS survival
FROM p, (SELECT unnest({list(REPORTED_DAYS)}) AS day) GROUP BY gender, day
"""


def matched_controls(spark: SparkSession, data_dir: str, max_age_gap: int = 2) -> DataFrame:
    """Each adult who died in hospital with a survivor of the same gender and year group and
    nearly the same age, for as many of them as possible."""
    t = Tables(spark, data_dir)
    died = t.admissions.groupBy("subject_id").agg(F.coalesce(F.max(col("hospital_expire_flag") == 1), F.lit(False)).alias("died"))
    people = t.patients.filter("anchor_age >= 18").select("subject_id", "gender", "anchor_year_group", "anchor_age").distinct()
    people = materialize(people.join(died, "subject_id"), "people")
    pairs = match_controls(people, "subject_id", "died", ["gender", "anchor_year_group"], "anchor_age", max_age_gap)
    return pairs.withColumnRenamed("gap", "age_gap")


def mortality_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly age, stay length, counts, vitals and gender go with in-hospital death, over
    all complete adult stays."""
    stays = adult_stays(Tables(spark, data_dir)).filter("complete").withColumn("male", (col("gender") == "M").cast("int"))
    numeric = ["age", "los_hours", "n_diagnoses", "n_medications", *VITALS]
    return odds_ratios(stays, "label", numeric, ["male"])


def impute_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All adult stays with missing BMI and blood pressures estimated from the other features.
    The errors of the estimates are written as a table of their own in the work folder."""
    stays = materialize(adult_stays(Tables(spark, data_dir)), "adult-stays")
    filled, errors = impute(stays, VITALS, NUMERIC, CATEGORICAL, group="subject_id")
    errors.write.parquet(work_path(spark, "imputation-errors"))
    return filled.select("subject_id", "hadm_id", *VITALS, "n_filled")
