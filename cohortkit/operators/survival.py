"""Survival over time when some patients are lost to follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import col


def kaplan_meier(rows: DataFrame, group: str, time: str, died: str, days) -> DataFrame:
    """Per ``group`` (NULL is one) and day of ``days``: ``n_patients``, those ``at_risk`` just
    before the day, ``deaths`` up to it, and the Kaplan-Meier estimate of ``survival`` beyond it.

    ``rows`` has one row per patient with the whole day ``time`` at which they died or, where
    ``died`` is false, were last seen alive; they still count as at risk on that day. Patients
    are counted by day first, so the window holds one row per day of follow-up.
    """
    daily = rows.groupBy(col(group).alias("g"), col(time).alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(col(died)).alias("d"))
    later = Window.partitionBy("g").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lives_on = 1 - F.col("d") / F.sum("n").over(later)
    reported = F.explode(F.array(*[F.lit(int(d)) for d in days])).alias("day")
    by_day = daily.withColumn("lives_on", lives_on).select("*", reported)
    reached = F.col("t") <= F.col("day")
    return by_day.groupBy("g", "day").agg(
        F.sum("n").alias("n_patients"),
        F.sum(F.when(F.col("t") >= F.col("day"), F.col("n")).otherwise(0)).alias("at_risk"),
        F.sum(F.when(reached, F.col("d")).otherwise(0)).alias("deaths"),
        F.product(F.when(reached, F.col("lives_on")).otherwise(1.0)).alias("survival"),
    ).withColumnRenamed("g", group)
