"""Profiles of a cohort and of the raw tables: what accompanies a disease, who is in a
cohort, how synthetic columns differ from real ones, and which raw rows are unsound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, is_missing, strip
from cohortkit.operators.codes import first_match_map
from cohortkit.operators.cohort import vital_values
from cohortkit.operators.ranking import running_totals
from cohortkit.plans.cohort_jobs import HEART_FAILURE_COHORT_SQL, cohort_of
from cohortkit.plans.quality_jobs import DISCRETE_COLUMNS, real_visits
from cohortkit.session import Tables, materialize, work_path


def _union(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def with_disease_root(diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``diagnoses`` with ``root``, the first 3 characters of the ICD-10 code, converted through
    the crosswalk for version 9; NULL for codes that have none. The case of codes is ignored; of
    several equal keys the first crosswalk line counts."""
    crosswalk = crosswalk.withColumn("diagnosis_code", F.upper(strip(col("diagnosis_code"))))
    coded = diagnoses.withColumn("code", F.upper(strip(col("icd_code")))).join(
        first_match_map(crosswalk), (col("icd_version") == 9) & (F.col("code") == F.col("__code")), "left")
    full = F.when(col("icd_version") == 9, F.upper(strip(F.col("__converted")))).otherwise(F.col("code"))
    root = F.substring(full, 1, 3)
    return coded.select(*[col(c) for c in diagnoses.columns], F.when(root != "", root).alias("root"))


def comorbidity_profile(spark: SparkSession, data_dir: str, min_age: int = 18) -> DataFrame:
    """Per 3-character ICD-10 root: how many heart-failure stays and how many other adult
    stays carry it, their shares and the ratio of the shares."""
    t = Tables(spark, data_dir)
    adults = t.patients.filter(col("anchor_age") >= min_age).select("subject_id")
    diagnoses = t.diagnoses_icd.filter("subject_id IS NOT NULL AND hadm_id IS NOT NULL").join(adults, "subject_id", "left_semi")
    chosen = cohort_of(spark, data_dir, groups=("demographics",)).select("subject_id", "hadm_id", F.lit(True).alias("chosen")).distinct()
    rows = with_disease_root(diagnoses, t.icd_crosswalk).select("subject_id", "hadm_id", "root").distinct().join(
        chosen, ["subject_id", "hadm_id"], "left")
    rows = materialize(rows.withColumn("chosen", F.coalesce("chosen", F.lit(False))), "stay-roots")
    stays = rows.select("subject_id", "hadm_id", "chosen").distinct().agg(
        F.count_if("chosen").alias("cohort"), F.count_if(~F.col("chosen")).alias("other")).first()
    counts = rows.filter("root IS NOT NULL").groupBy("root").agg(
        F.count_if("chosen").alias("n_cohort"), F.count_if(~F.col("chosen")).alias("n_other"))
    shares = counts.select(
        "root", "n_cohort", "n_other", F.try_divide("n_cohort", F.lit(stays["cohort"])).alias("share_cohort"),
        F.try_divide("n_other", F.lit(stays["other"])).alias("share_other"))
    return shares.withColumn("ratio", F.try_divide("share_cohort", "share_other"))


COMORBIDITY_SQL = f"""
WITH cohort AS (SELECT DISTINCT subject_id, hadm_id FROM ({HEART_FAILURE_COHORT_SQL})),
lookup AS (SELECT upper(trim(diagnosis_code)) AS k, arg_min_null(icd10cm, line_no) AS c FROM icd_crosswalk
  WHERE diagnosis_code IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT d.subject_id, d.hadm_id, nullif(substr(upper(trim(CASE WHEN d.icd_version = 9 THEN l.c
    ELSE d.icd_code END)), 1, 3), '') AS root, c.hadm_id IS NOT NULL AS chosen
  FROM diagnoses_icd d JOIN (SELECT DISTINCT subject_id FROM patients WHERE anchor_age >= 18) p ON d.subject_id = p.subject_id
  LEFT JOIN lookup l ON d.icd_version = 9 AND upper(trim(d.icd_code)) = l.k
  LEFT JOIN cohort c ON d.subject_id = c.subject_id AND d.hadm_id = c.hadm_id WHERE d.hadm_id IS NOT NULL),
n AS (SELECT count(*) FILTER (chosen) AS a, count(*) FILTER (NOT chosen) AS b
  FROM (SELECT DISTINCT subject_id, hadm_id, chosen FROM r)),
g AS (SELECT root, count(*) FILTER (chosen) AS n_cohort, count(*) FILTER (NOT chosen) AS n_other FROM r
  WHERE root IS NOT NULL GROUP BY root)
SELECT root, n_cohort, n_other, n_cohort / nullif(a, 0) AS share_cohort, n_other / nullif(b, 0) AS share_other,
  (n_cohort / nullif(a, 0)) / nullif(n_other / nullif(b, 0), 0) AS ratio FROM g, n
"""


MEASURES = ["age", "los_hours", "n_diagnoses", "n_medications", "bmi", "bp_systolic", "bp_diastolic"]
CATEGORIES = ["gender", "admission_type", "admission_location", "insurance", "race", "marital_status"]
OUTCOMES = ["all", "survived", "died"]


def cohort_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heart-failure cohort by outcome: quartiles of its measures and shares of its
    categories, in one row per feature, level and patient group."""
    cohort = materialize(cohort_of(spark, data_dir), "cohort")
    flag = col("hospital_expire_flag")
    groups = F.filter(F.array(F.lit("all"), F.when(flag == 0, "survived").when(flag == 1, "died")), lambda g: g.isNotNull())
    rows = cohort.withColumn("patient_group", F.explode(groups))
    every = spark.createDataFrame([(g,) for g in OUTCOMES], "patient_group string")
    totals = every.join(rows.groupBy("patient_group").agg(F.count(F.lit(1)).alias("total")), "patient_group", "left")

    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), col(c).cast("double").alias("v")) for c in MEASURES]))
    value = F.when(~F.isnan("m.v"), F.col("m.v"))
    # Grouped percentiles keep one counter for each distinct value, not the rows.
    quartiles = rows.select("patient_group", measures.alias("m")).select("patient_group", "m.feature", value.alias("v")).groupBy(
        "feature", "patient_group").agg(F.count("v").alias("n"), F.percentile("v", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"))
    names = spark.createDataFrame([(c, g) for c in MEASURES for g in OUTCOMES], "feature string, patient_group string")
    numeric = names.join(quartiles, ["feature", "patient_group"], "left").select(
        "feature", F.lit(None).cast("string").alias("level"), "patient_group", "n", *[F.get("q", i).alias(q) for i, q in enumerate(("q1", "median", "q3"))])

    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), col(c).alias("level")) for c in CATEGORIES]))
    counts = rows.select("patient_group", levels.alias("m")).groupBy("m.feature", "m.level").agg(
        *[F.count_if(F.col("patient_group") == g).alias(g) for g in OUTCOMES])
    pairs = F.explode(F.array(*[F.struct(F.lit(g).alias("g"), F.col(g).alias("n")) for g in OUTCOMES]))
    missing = [F.lit(None).cast("double").alias(q) for q in ("q1", "median", "q3")]
    categorical = counts.select("feature", "level", pairs.alias("p")).select("feature", "level", F.col("p.g").alias("patient_group"), "p.n", *missing)
    return numeric.unionByName(categorical).join(F.broadcast(totals), "patient_group").select(
        "feature", "level", "patient_group", F.coalesce("n", F.lit(0)).alias("n"),
        F.try_divide(F.coalesce("n", F.lit(0)), "total").alias("share"), "q1", "median", "q3")


def _characteristics_sql() -> str:
    member = "(g = 'all' OR (g = 'survived' AND hospital_expire_flag = 0) OR (g = 'died' AND hospital_expire_flag = 1))"
    numeric = [f"""SELECT '{c}' AS feature, NULL::VARCHAR AS level, g AS patient_group, count({c}) FILTER ({member}) AS n,
  count({c}) FILTER ({member}) / nullif(count(*) FILTER ({member}), 0) AS share, {', '.join(
  f"quantile_cont({c}::DOUBLE, {q}) FILTER ({member}) AS {name}" for q, name in ((0.25, 'q1'), (0.5, 'median'), (0.75, 'q3')))}
FROM c, g GROUP BY g""" for c in MEASURES]
    levels = [f"""SELECT '{c}', {c}, g, count(*) FILTER ({member}),
  count(*) FILTER ({member}) / nullif((SELECT count(*) FROM c WHERE {member}), 0), NULL, NULL, NULL FROM c, g GROUP BY {c}, g"""
              for c in CATEGORIES]
    return f"WITH c AS MATERIALIZED ({HEART_FAILURE_COHORT_SQL}), g AS (SELECT unnest({OUTCOMES}) AS g)\n" + "\nUNION ALL\n".join(numeric + levels)


COHORT_CHARACTERISTICS_SQL = _characteristics_sql()


ROWS_PER_GROUPING_TASK = 500_000


def repeated_rows(table: DataFrame, n_rows: int) -> DataFrame:
    """The surplus copies among the ``n_rows`` rows of ``table``: k - 1 of k equal rows.

    Rows are dealt by their hash before they are grouped, over tasks in proportion to the table.
    Grouping each file split first would hold nearly all its rows in memory and merge few.
    """
    dealt = table.withColumn("__hash", F.xxhash64(*table.columns)).repartition(max(1, -(-n_rows // ROWS_PER_GROUPING_TASK)), "__hash")
    copies = dealt.groupBy("__hash", *table.columns).agg(F.count(F.lit(1)).alias("__copies")).filter("__copies > 1")
    extra = F.explode(F.sequence(F.lit(2).cast("long"), F.col("__copies")))
    return copies.withColumn("__copy", extra).select(*table.columns)


def clinical_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and check: how many rows fail it. The failing rows are written to a
    quarantine folder per table and check; the tables stay as they are."""
    t = Tables(spark, data_dir)
    root = work_path(spark, "quarantine")
    known = t.patients.select("subject_id")
    stays = t.admissions.select("subject_id", "hadm_id")
    checks, sizes = [], {}
    for name in ("admissions", "diagnoses_icd", "omr", "prescriptions"):
        checks.append((name, "unknown_patient", getattr(t, name).join(known, "subject_id", "left_anti")))
    for name in ("diagnoses_icd", "prescriptions"):
        checks.append((name, "unknown_stay", getattr(t, name).join(stays, ["subject_id", "hadm_id"], "left_anti")))
    checks.append(("admissions", "negative_stay", t.admissions.filter("dischtime < admittime")))
    v = vital_values()
    unread = ((v["kind"] == "bmi") & v["bmi"].isNull()) | ((v["kind"] == "bp") & (v["bp_systolic"].isNull() | v["bp_diastolic"].isNull()))
    checks.append(("omr", "unreadable_value", t.omr.filter(unread)))
    for name in ("patients", "admissions", "diagnoses_icd", "omr", "prescriptions"):
        sizes[name] = getattr(t, name).count()
        checks.append((name, "repeated_row", repeated_rows(getattr(t, name), sizes[name])))
    rows = []
    for name, check, failing in checks:
        path = f"{root}/{name}/check_name={check}"
        failing.write.parquet(path)
        rows.append((name, check, sizes[name], spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, check_name string, n_rows bigint, n_bad bigint")


def _audit_sql() -> str:
    def row(table: str, check: str, bad: str) -> str:
        return f"SELECT '{table}' AS table_name, '{check}' AS check_name, (SELECT count(*) FROM {table}) AS n_rows, ({bad})::BIGINT AS n_bad"

    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    readable = lambda x: f"coalesce(regexp_full_match(trim({x}, E' \\t\\n\\r'), '{number}'), false)"
    parts = [row(t, "unknown_patient", f"SELECT count(*) FROM {t} x WHERE NOT EXISTS (FROM patients p WHERE p.subject_id = x.subject_id)")
             for t in ("admissions", "diagnoses_icd", "omr", "prescriptions")]
    parts += [row(t, "unknown_stay", f"SELECT count(*) FROM {t} x WHERE NOT EXISTS (FROM admissions a WHERE a.subject_id = x.subject_id AND a.hadm_id = x.hadm_id)")
              for t in ("diagnoses_icd", "prescriptions")]
    parts.append(row("admissions", "negative_stay", "SELECT count(*) FROM admissions WHERE dischtime < admittime"))
    parts.append(row("omr", "unreadable_value", f"""SELECT count(*) FROM omr WHERE (starts_with(result_name, 'BMI') AND NOT {readable('result_value')})
  OR (starts_with(result_name, 'Blood Pressure') AND NOT ({readable("split_part(result_value, '/', 1)")} AND {readable("split_part(result_value, '/', 2)")}))"""))
    parts += [row(t, "repeated_row", f"SELECT (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
              for t in ("patients", "admissions", "diagnoses_icd", "omr", "prescriptions")]
    return "\nUNION ALL\n".join(parts)


CLINICAL_AUDIT_SQL = _audit_sql()


def marginal_gaps(real: DataFrame, synthetic: DataFrame, discrete) -> DataFrame:
    """Per column, how far its distribution differs between two tables: half the summed
    difference of shares for ``discrete`` columns, the largest difference of cumulative
    shares for the others, and the share of missing values on each side."""

    def cells(df: DataFrame, side: str) -> DataFrame:
        items = [F.struct(F.lit(c).alias("column_name"), F.lit(c in discrete).alias("discrete"), is_missing(df, c).alias("missing"),
                          (col(c).cast("string") if c in discrete else F.lit(None).cast("string")).alias("level"),
                          (F.lit(None).cast("double") if c in discrete else F.when(~is_missing(df, c), col(c).cast("double"))).alias("v"))
                 for c in real.columns]
        return df.select(F.explode(F.array(*items)).alias("x")).select("x.*", F.lit(side).alias("side"))

    real_side, synthetic_side = F.col("side") == "real", F.col("side") == "synthetic"
    counts = cells(real, "real").unionByName(cells(synthetic, "synthetic")).groupBy("column_name", "discrete", "missing", "level", "v").agg(
        F.count_if(real_side).alias("r"), F.count_if(synthetic_side).alias("s"))
    counts = materialize(counts, "levels")
    held = F.col("discrete") | ~F.col("missing")
    totals = counts.groupBy("column_name").agg(
        F.sum("r").alias("rows_r"), F.sum("s").alias("rows_s"), F.sum(F.when(held, F.col("r"))).alias("held_r"), F.sum(F.when(held, F.col("s"))).alias("held_s"),
        F.sum(F.when(F.col("missing"), F.col("r")).otherwise(0)).alias("gone_r"), F.sum(F.when(F.col("missing"), F.col("s")).otherwise(0)).alias("gone_s"))
    sizes = {r["column_name"]: r for r in totals.collect()}  # one row per column
    shares = counts.filter("discrete").join(F.broadcast(totals), "column_name")
    apart = F.try_divide("r", "held_r") - F.try_divide("s", "held_s")
    gaps = [shares.groupBy("column_name").agg((F.sum(F.abs(apart)) / 2).alias("gap"))]
    for c in real.columns:
        if c not in discrete and c in sizes and sizes[c]["held_r"] and sizes[c]["held_s"]:
            own = counts.filter((F.col("column_name") == c) & ~F.col("missing"))
            apart = F.col("cum_r") / sizes[c]["held_r"] - F.col("cum_s") / sizes[c]["held_s"]
            gaps.append(running_totals(own, "v", ["r", "s"]).agg(F.lit(c).alias("column_name"), F.max(F.abs(apart)).alias("gap")))
    names = real.sparkSession.createDataFrame([(c,) for c in real.columns], "column_name string")
    return names.join(totals, "column_name", "left").join(_union(gaps), "column_name", "left").select(
        "column_name", F.when(F.col("gap") > 1, 1.0).otherwise(F.col("gap")).alias("gap"), F.try_divide("gone_r", "rows_r").alias("missing_real"),
        F.try_divide("gone_s", "rows_s").alias("missing_synthetic"))


def synthetic_marginal_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the columns of synthetic visits and real heart-failure stays."""
    synthetic = Tables(spark, data_dir).synthetic_visits
    real = real_visits(spark, data_dir, synthetic).drop("hadm_id")
    return marginal_gaps(real, synthetic.select(*real.columns), DISCRETE_COLUMNS)
