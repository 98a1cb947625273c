"""Trends of outpatient vitals before each hospital stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, lenient_number
from cohortkit.operators.asof import asof_join
from cohortkit.operators.cohort import pressure_part
from cohortkit.session import Tables

# Day numbers are counted from 2100-01-01 to keep the sums of squares small.
DAY_ORIGIN = "2100-01-01"
SUMS = ["n", "sx", "sxx", "sy", "sxy"]


def _daily_sums(omr: DataFrame) -> DataFrame:
    """Per patient, kind and day: count and sums of day, day², value and day x value.

    Aggregating by day first bounds every patient to one row per day with a
    measurement, however many rows a patient has.
    """
    name = col("result_name")
    kinds = F.array(
        F.struct(F.lit("bmi").alias("kind"), F.when(name.startswith("BMI"), lenient_number(col("result_value")))
                 .alias("y")),
        F.struct(F.lit("sbp").alias("kind"), F.when(name.startswith("Blood Pressure"), pressure_part(0))
                 .alias("y")),
    )
    x = F.datediff(col("chartdate"), F.lit(DAY_ORIGIN).cast("date")).cast("bigint")
    rows = omr.filter(name.startswith("BMI") | name.startswith("Blood Pressure")).select(
        "subject_id", col("chartdate").alias("day"), x.alias("x"), F.explode(kinds).alias("k"))
    # Values as decimals and days as integers keep every sum exact, so differences of
    # running sums lose nothing however long a patient's history is.
    rows = rows.select("subject_id", "day", "x", "k.kind", F.col("k.y").cast("decimal(20,6)").alias("y"))
    rows = rows.filter(F.col("y").isNotNull())
    return rows.groupBy("subject_id", "kind", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("y").cast("decimal(38,6)").alias("sy"), F.sum(F.col("x") * F.col("y")).cast("decimal(38,6)").alias("sxy"))


def vitals_trend(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Per stay, the least-squares slope (per year) of BMI and of systolic pressure over the
    patient's outpatient measurements dated in the ``days`` days up to the admission
    date, with the number of measurements used. NULL with fewer than two distinct days.

    Window sums are differences of per-patient running sums read at two dates by one
    backward as-of join, so no stay is paired with its measurements one by one.
    """
    t = Tables(spark, data_dir)
    daily = _daily_sums(t.omr)
    running = Window.partitionBy("subject_id", "kind").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = daily.select("subject_id", "kind", "day", *[F.sum(c).over(running).alias(f"c_{c}") for c in SUMS])
    stays = t.admissions.select("subject_id", "hadm_id", col("admittime").cast("date").alias("__end"))
    probes = stays.select(
        "subject_id", "hadm_id", F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.lit(edge).alias("edge"),
                     (F.col("__end") if edge == "end" else F.date_sub("__end", days)).alias("at"))
            for k in ("bmi", "sbp") for edge in ("end", "start")])).alias("p"))
    probes = probes.select("subject_id", "hadm_id", "p.kind", "p.edge", "p.at")
    found = asof_join(probes, cumulative, "at", "day", by=["subject_id", "kind"], direction="backward")
    sums = {}
    zero = {"n": F.lit(0).cast("bigint"), "sx": F.lit(0).cast("bigint"), "sxx": F.lit(0).cast("bigint"),
            "sy": F.lit(0).cast("decimal(38,6)"), "sxy": F.lit(0).cast("decimal(38,6)")}
    for kind in ("bmi", "sbp"):
        for c in SUMS:
            end = F.max(F.when((F.col("kind") == kind) & (F.col("edge") == "end"), F.col(f"c_{c}")))
            start = F.max(F.when((F.col("kind") == kind) & (F.col("edge") == "start"), F.col(f"c_{c}")))
            sums[(kind, c)] = (F.coalesce(end, zero[c]) - F.coalesce(start, zero[c])).alias(f"{kind}_{c}")
    window = found.groupBy("subject_id", "hadm_id").agg(*sums.values())

    def slope(kind: str) -> F.Column:
        n, sx, sxx, sy, sxy = [F.col(f"{kind}_{c}").cast("decimal(38,6)") for c in SUMS]
        den = n * sxx - sx * sx
        num = n * sxy - sx * sy
        return F.when(den > 0, num.cast("double") / den.cast("double") * F.lit(365.25))

    return window.select(
        "subject_id", "hadm_id",
        F.col("bmi_n").cast("bigint").alias("n_bmi"), slope("bmi").alias("bmi_slope_per_year"),
        F.col("sbp_n").cast("bigint").alias("n_systolic"), slope("sbp").alias("systolic_slope_per_year"),
    )


VITALS_TREND_SQL = r"""
WITH m AS (
  SELECT subject_id, chartdate, CAST(chartdate - DATE '2100-01-01' AS DOUBLE) AS x, 'bmi' AS kind,
    CASE WHEN regexp_full_match(trim(result_value, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN CAST(trim(result_value, E' \t\n\r') AS DOUBLE) END AS y
  FROM omr WHERE starts_with(result_name, 'BMI')
  UNION ALL
  SELECT subject_id, chartdate, CAST(chartdate - DATE '2100-01-01' AS DOUBLE), 'sbp',
    CASE WHEN regexp_full_match(trim(split_part(result_value, '/', 1), E' \t\n\r'),
      '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN CAST(trim(split_part(result_value, '/', 1), E' \t\n\r') AS DOUBLE) END
  FROM omr WHERE starts_with(result_name, 'Blood Pressure')),
w AS (SELECT a.subject_id, a.hadm_id, m.kind, m.x, m.y FROM admissions a JOIN m ON m.subject_id = a.subject_id
  AND m.y IS NOT NULL AND m.chartdate <= CAST(a.admittime AS DATE)
  AND m.chartdate > CAST(a.admittime AS DATE) - INTERVAL 365 DAY),
g AS (SELECT hadm_id, kind, count(*) AS n, count(DISTINCT x) AS d, regr_slope(y, x) * 365.25 AS s FROM w
  GROUP BY hadm_id, kind)
SELECT a.subject_id, a.hadm_id, coalesce(b.n, 0) AS n_bmi, CASE WHEN b.d >= 2 THEN b.s END AS bmi_slope_per_year,
  coalesce(p.n, 0) AS n_systolic, CASE WHEN p.d >= 2 THEN p.s END AS systolic_slope_per_year
FROM admissions a LEFT JOIN g b ON a.hadm_id = b.hadm_id AND b.kind = 'bmi'
LEFT JOIN g p ON a.hadm_id = p.hadm_id AND p.kind = 'sbp'
"""
