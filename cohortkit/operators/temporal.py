"""Stay intervals: length of stay, follow-up admissions and readmission labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, hours_between, round_half_up_hours
from cohortkit.operators.asof import asof_join


def length_of_stay(
    df: DataFrame, admit_col: str = "admittime", disch_col: str = "dischtime", rounded: bool = False
) -> DataFrame:
    """Add ``los`` (a day-to-second interval) and ``los_hours`` (fractional hours, or hours
    rounded half up when ``rounded``). NULL when either time is NULL; negative when the
    discharge precedes the admission."""
    a, d = col(admit_col), col(disch_col)
    hours = hours_between(a, d)
    return df.withColumn("los", d - a).withColumn("los_hours", round_half_up_hours(hours) if rounded else hours)


def followup_exists(
    stays: DataFrame,
    gap_days: int = 14,
    group_col: str = "subject_id",
    admit_col: str = "admittime",
    disch_col: str = "dischtime",
    bucket_days: int = 30,
) -> DataFrame:
    """Add ``has_followup``: does the same patient have an admission strictly after this
    stay's discharge and at most ``gap_days`` later (the stay itself included)?

    Only the earliest admission after the discharge matters, so this is a strict forward
    as-of join of discharges against admissions rather than a self-join that would pair
    every two stays of a patient. A NULL discharge gives false.
    """
    admits = stays.select(col(group_col).alias(group_col), col(admit_col).alias("__next_admit"))
    matched = asof_join(
        stays,
        admits,
        left_time=disch_col,
        right_time="__next_admit",
        by=[group_col],
        direction="forward",
        allow_exact_matches=False,
        bucket_days=bucket_days,
    )
    within = F.col("__next_admit") <= col(disch_col) + F.make_dt_interval(F.lit(gap_days))
    return matched.withColumn("has_followup", F.coalesce(within, F.lit(False))).drop("__next_admit")


def readmission_partition(
    stays: DataFrame,
    gap_days: int = 14,
    group_col: str = "subject_id",
    visit_col: str = "hadm_id",
    admit_col: str = "admittime",
    disch_col: str = "dischtime",
) -> DataFrame:
    """Add ``partition``: each patient's first stay (by admission time, then visit id) is
    ``case`` when any of the patient's stays is admitted strictly after its discharge and
    at most ``gap_days`` later, else ``control``; a patient's only stay is ``control``; the
    last stay is ``last`` and the ones between ``redundant``.

    Built from two aggregations per patient and joins, so a patient with very many stays
    is reduced map-side instead of being collected into one window task.
    """
    g, v, a, d = col(group_col), col(visit_col), col(admit_col), col(disch_col)
    order = F.struct(a, v)
    per_patient = stays.groupBy(g.alias("__g")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(F.struct(v.alias("v"), d.alias("d")), order).alias("__first"),
        F.max_by(v, order).alias("__last"),
    )
    with_first = stays.join(per_patient, g == F.col("__g"), "inner")
    first_disch = F.col("__first.d")
    hit = (a > first_disch) & (a <= first_disch + F.make_dt_interval(F.lit(gap_days)))
    case = with_first.groupBy("__g").agg(F.bool_or(F.coalesce(hit, F.lit(False))).alias("__case"))
    labelled = with_first.join(case, on="__g", how="inner")
    part = (
        F.when(F.col("__n") == 1, F.lit("control"))
        .when(v.eqNullSafe(F.col("__first.v")), F.when(F.col("__case"), "case").otherwise("control"))
        .when(v.eqNullSafe(F.col("__last")), F.lit("last"))
        .otherwise(F.lit("redundant"))
    )
    return labelled.select(*[col(c) for c in stays.columns], part.alias("partition"))
