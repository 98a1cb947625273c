"""Cohort building blocks: demographics, vitals, per-stay counts and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, lenient_integer, lenient_number, last_chars_int, strip
from cohortkit.operators.asof import asof_join


def derive_demographics(patients: DataFrame, reference_year: int = 2019) -> DataFrame:
    """Add ``yob``, ``min_valid_year`` and ``age`` from the anchor fields.

    ``min_valid_year = anchor_year + reference_year - last year of anchor_year_group``
    maps the shifted anchor year back onto the real year band; ``age`` is the age in the
    anchor year, not at admission.
    """
    return patients.select(
        "*",
        (col("anchor_year") - col("anchor_age")).alias("yob"),
        (col("anchor_year") + F.lit(reference_year) - last_chars_int(col("anchor_year_group"), 4)).alias(
            "min_valid_year"
        ),
        col("anchor_age").alias("age"),
    )


def diagnosis_count(
    stays: DataFrame, diagnoses: DataFrame, visit_col: str = "hadm_id", out_col: str = "n_diagnoses"
) -> DataFrame:
    """Attach the number of diagnosis rows (non-NULL ``seq_num``) per stay, NULL if none.

    Counts are aggregated before the join, partially on each task, so a stay or patient
    with very many rows is reduced before the shuffle.
    """
    counts = diagnoses.filter(col(visit_col).isNotNull()).groupBy(col(visit_col).alias("__v")).agg(
        F.count(col("seq_num")).alias(out_col)
    )
    return stays.join(counts, col(visit_col) == F.col("__v"), "left").drop("__v")


def medication_count(
    stays: DataFrame,
    prescriptions: DataFrame,
    visit_col: str = "hadm_id",
    out_col: str = "n_medications",
    zero_col: str | None = None,
) -> DataFrame:
    """Attach the number of prescription rows per stay, NULL if none; ``zero_col``, when
    given, holds the same count with 0 for none."""
    counts = prescriptions.filter(col(visit_col).isNotNull()).groupBy(col(visit_col).alias("__v")).agg(
        F.count(F.lit(1)).alias(out_col)
    )
    out = stays.join(counts, col(visit_col) == F.col("__v"), "left").drop("__v")
    if zero_col:
        out = out.withColumn(zero_col, F.coalesce(col(out_col), F.lit(0).cast("bigint")))
    return out


def vital_values(bmi_prefix: str = "BMI", bp_prefix: str = "Blood Pressure") -> dict:
    """Expressions over a measurement row: its ``kind`` (``bmi``, ``bp`` or NULL), the BMI
    value, and the first two '/'-separated parts of a pressure, read after stripping white
    space and NULL when not a number."""
    name, value = col("result_name"), col("result_value")
    is_bmi, is_bp = name.startswith(bmi_prefix), name.startswith(bp_prefix)
    parts = F.split(value, "/")
    return {
        "kind": F.when(is_bmi, F.lit("bmi")).when(is_bp, F.lit("bp")),
        "bmi": F.when(is_bmi, lenient_number(value)),
        "bp_systolic": F.when(~is_bmi, lenient_number(F.get(parts, 0))),
        "bp_diastolic": F.when(~is_bmi, lenient_number(F.get(parts, 1))),
    }


def parse_vitals(omr: DataFrame, bmi_prefix: str = "BMI", bp_prefix: str = "Blood Pressure") -> DataFrame:
    """Numeric vitals from measurement rows, as ``vital_values`` reads them. Other
    measurements are dropped."""
    name = col("result_name")
    return omr.filter(name.startswith(bmi_prefix) | name.startswith(bp_prefix)).select(
        col("subject_id"), col("chartdate"), *[v.alias(n) for n, v in vital_values(bmi_prefix, bp_prefix).items()])


def nearest_measurement(
    stays: DataFrame,
    omr: DataFrame,
    name_filter,
    value_cols: dict,
    date_col: str | None = None,
    prefer=(("seq_num", "desc"), ("result_name", "desc")),
    time_col: str = "admittime",
    by: str = "subject_id",
    bucket_days: int = 30,
) -> DataFrame:
    """Attach, per stay, columns computed from the measurement nearest to ``time_col``.

    ``name_filter`` selects measurement rows; ``value_cols`` maps output names to
    expressions over ``result_value``; the equally distant earlier date wins, then
    ``prefer``. ``date_col`` names an output column for the matched chart date.
    """
    right = omr.filter(name_filter).select(
        col(by), col("chartdate").alias("__date"), col("seq_num"), col("result_name"), col("result_value")
    )
    right = right.select(
        col(by), "__date", *[col(c) for c, _ in prefer],
        *[expr.alias(name) for name, expr in value_cols.items()],
    )
    right = right.toDF(*[c if c == by or c == "__date" or c in value_cols else f"__pref_{c}" for c in right.columns])
    pref = [(f"__pref_{c}", d) for c, d in prefer]
    joined = asof_join(stays, right, time_col, "__date", by=[by], direction="nearest", prefer=pref,
                       bucket_days=bucket_days)
    keep = [c for c in stays.columns] + ([F.col("__date").alias(date_col)] if date_col else []) + list(value_cols)
    return joined.select(*[col(c) if isinstance(c, str) else c for c in keep])


def pressure_part(index: int, as_integer: bool = False):
    part = strip(F.get(F.split(col("result_value"), "/"), index))
    return lenient_integer(part) if as_integer else lenient_number(part)


def closest_vitals(stays: DataFrame, omr: DataFrame, exact: bool, dates: bool = False,
                   integer_pressure: bool = False, bucket_days: int = 30, time_col: str = "admittime") -> DataFrame:
    """Attach the BMI and blood pressure nearest to admission.

    ``exact`` matches the names 'BMI (kg/m2)' and 'Blood Pressure' exactly, preferring the
    highest sequence number on a date; otherwise any name starting with 'BMI' or
    'Blood Pressure', preferring the highest sequence number, then the greatest name.
    ``dates`` adds ``chartdate_x`` (BMI) and ``chartdate_y`` (pressure).
    """
    name = col("result_name")
    if exact:
        bmi_rows, bp_rows = name == F.lit("BMI (kg/m2)"), name == F.lit("Blood Pressure")
        prefer = (("seq_num", "desc"),)
    else:
        bmi_rows, bp_rows = name.startswith("BMI"), name.startswith("Blood Pressure")
        prefer = (("seq_num", "desc"), ("result_name", "desc"))
    # Both lookups run on the distinct (patient, stay, time) triples only, independently of
    # each other, and are joined back once: the wide stay rows are not carried through the
    # time-bucket shuffles, and the second lookup does not recompute the first.
    keys = ["subject_id", "hadm_id", time_col]
    triples = stays.select(*keys).distinct()
    bmi = nearest_measurement(
        triples, omr, bmi_rows, {"bmi": lenient_number(col("result_value"))},
        date_col="chartdate_x" if dates else None, prefer=prefer, bucket_days=bucket_days, time_col=time_col,
    )
    bp = nearest_measurement(
        triples, omr, bp_rows,
        {"bp_systolic": pressure_part(0, integer_pressure), "bp_diastolic": pressure_part(1, integer_pressure)},
        date_col="chartdate_y" if dates else None, prefer=prefer, bucket_days=bucket_days, time_col=time_col,
    )
    vitals = _join_on(bmi, bp, keys, "inner")
    return _join_on(stays, vitals, keys, "left")


def _join_on(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Join on NULL-safe equality of ``keys``, keeping the left key columns."""
    renamed = right.select(*[col(c).alias(f"__j_{c}") if c in keys else col(c) for c in right.columns])
    cond = [col(k).eqNullSafe(F.col(f"__j_{k}")) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.select(*[col(c) for c in left.columns], *[col(c) for c in right.columns if c not in keys])


def mortality_label(df: DataFrame, flag_col: str = "hospital_expire_flag", dod_col: str = "dod") -> DataFrame:
    """``label``: 1 when the stay ended in death, else 0. ``label_old``: 0 when the date of
    death is unknown or the flag is 0, 1 when the flag is 1, otherwise NULL."""
    flag, dod = col(flag_col), col(dod_col)
    old = F.when(dod.isNull() | (flag == 0), F.lit(0)).when(flag == 1, F.lit(1))
    return df.withColumn("label", F.when(flag == 1, F.lit(1)).otherwise(F.lit(0))).withColumn(
        "label_old", old.cast("int")
    )
