"""Model evaluation metrics as aggregates over (label, score) or (label, prediction).

Scores are first grouped by distinct value, which reduces the data to one row per score
before any ordering; ordered sums then run through ``running_totals``, never through a
single global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col
from cohortkit.operators.ranking import running_totals


def _score_counts(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    y, s = col(label), col(score).cast("double")
    usable = df.filter(y.isNotNull() & s.isNotNull() & ~F.isnan(s))
    return usable.groupBy(s.alias("score")).agg(
        F.sum(F.when(y == F.lit(positive), 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(y == F.lit(positive), 0).otherwise(1)).cast("double").alias("neg"),
    )


def roc_auc(df: DataFrame, label: str, score: str, positive=1, out_col: str = "roc_auc") -> DataFrame:
    """Area under the ROC curve, ties counted half: the share of (positive, negative)
    pairs ordered correctly. NULL when a class is absent. One row."""
    counts = running_totals(_score_counts(df, label, score, positive), "score", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = counts.agg(
        F.sum(F.col("pos") * (below + F.col("neg") / 2)).alias("u"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("u") / (F.col("p") * F.col("n")))
    return agg.select(auc.alias(out_col))


def roc_curve(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """One row per distinct score: ``threshold``, the false and true positive rates of
    ``score >= threshold``, plus a first row (NULL threshold, 0, 0); ``auc`` is the
    trapezoid area under these points, repeated on every row."""
    counts = _score_counts(df, label, score, positive)
    # Suffix sums (score at or above) are prefix sums in descending order.
    desc = counts.withColumn("__neg_score", -F.col("score"))
    cum = running_totals(desc, "__neg_score", ["pos", "neg"])
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    pts = cum.withColumn("P", F.lit(float(tot["P"] or 0))).withColumn("N", F.lit(float(tot["N"] or 0)))
    pts = pts.select(
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.col("pos"), F.col("neg"), F.col("cum_pos"), F.col("cum_neg"), F.col("P"), F.col("N"),
    )
    # Each step from the previous point adds a trapezoid of width neg/N and mean height
    # (tpr_prev + tpr) / 2, with tpr_prev = (cum_pos - pos) / P.
    # Without both classes there is no area.
    step = (F.col("neg") / F.col("N")) * ((F.col("cum_pos") - F.col("pos")) + F.col("cum_pos")) / (2 * F.col("P"))
    area = pts.agg(F.sum(F.when((F.col("P") > 0) & (F.col("N") > 0), step)).alias("auc"))
    auc = area.first()["auc"]
    spark = df.sparkSession
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    curve = origin.unionByName(pts.select("threshold", "fpr", "tpr"))
    return curve.withColumn("auc", F.lit(auc).cast("double"))


def rmse(df: DataFrame, target: str, prediction: str, out_col: str = "rmse") -> DataFrame:
    """Square root of the mean squared difference; one row."""
    return df.agg(F.sqrt(F.avg(F.pow(col(target) - col(prediction), 2))).alias(out_col))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted
    means. 0/0 gives 0. Built from the small (label, prediction) count table."""
    cm = df.groupBy(col(label).cast("string").alias("y"), col(prediction).cast("string").alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    classes = cm.select(F.col("y").alias("c")).union(cm.select(F.col("p").alias("c"))).distinct()
    per = classes.join(cm, (F.col("c") == F.col("y")) | (F.col("c") == F.col("p")), "left").groupBy("c").agg(
        F.sum(F.when((F.col("y") == F.col("c")) & (F.col("p") == F.col("c")), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("y") == F.col("c")) & (F.col("p") != F.col("c")), F.col("n")).otherwise(0)).alias("fn"),
        F.sum(F.when((F.col("y") != F.col("c")) & (F.col("p") == F.col("c")), F.col("n")).otherwise(0)).alias("fp"),
    )
    prec = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    per = per.select(
        F.col("c").alias("row_label"), prec.alias("precision"), rec.alias("recall"),
        (F.col("tp") + F.col("fn")).cast("long").alias("support"), F.col("tp"),
    ).withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    summary = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        _safe_div(F.sum("tp"), F.sum("support")).alias("acc"),
        F.sum("support").cast("long").alias("total"),
    )
    def row(name: str, p: str, r: str, f: str):
        return F.struct(F.lit(name).alias("row_label"), F.col(p).alias("precision"), F.col(r).alias("recall"),
                        F.col(f).alias("f1"), F.col("total").alias("support"))

    tail = summary.select(
        F.explode(F.array(row("accuracy", "acc", "acc", "acc"), row("macro avg", "mp", "mr", "mf"),
                          row("weighted avg", "wp", "wr", "wf"))).alias("r")
    ).select("r.*")
    return per.select("row_label", "precision", "recall", "f1", "support").unionByName(tail)


def exact_percentiles(df: DataFrame, value_col: str, percentiles, spark: SparkSession | None = None) -> DataFrame:
    """Linearly interpolated percentiles (0-100 scale) of the non-NULL values.

    Values are grouped by distinct value with counts; running counts give each value's
    rank range, and the two ranks around each requested position are looked up in that
    range table. No task holds more than one bucket of distinct values.
    """
    spark = spark or df.sparkSession
    v = col(value_col).cast("double")
    counts = df.filter(v.isNotNull() & ~F.isnan(v)).groupBy(v.alias("value")).agg(
        F.count(F.lit(1)).cast("double").alias("cnt")
    )
    cums, totals = running_totals(counts, "value", ["cnt"], with_totals=True)
    ranges = cums.select("value", (F.col("cum_cnt") - F.col("cnt")).alias("lo"), F.col("cum_cnt").alias("hi"))
    n = int(totals[0])
    schema = "percentile double, value double"
    if n == 0:
        return spark.createDataFrame([(float(p), None) for p in percentiles], schema)
    # Each percentile needs the values at ranks floor(h) and floor(h) + 1 (0-based).
    rows = []
    for p in percentiles:
        h = (n - 1) * float(p) / 100.0
        lo = int(h // 1)
        rows += [(float(p), h - lo, 0, lo), (float(p), h - lo, 1, min(lo + 1, n - 1))]
    targets = spark.createDataFrame(rows, "percentile double, frac double, which int, r bigint")
    hits = ranges.join(F.broadcast(targets), (F.col("r") >= F.col("lo")) & (F.col("r") < F.col("hi")), "inner")
    pairs = hits.groupBy("percentile", "frac").agg(
        F.max(F.when(F.col("which") == 0, F.col("value"))).alias("v0"),
        F.max(F.when(F.col("which") == 1, F.col("value"))).alias("v1"),
    )
    return pairs.select("percentile", (F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).alias("value"))


def approx_percentiles(df: DataFrame, value_col: str, percentiles, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from Spark's mergeable quantile sketch; each result is an input value
    whose rank is within ``n / accuracy`` of the requested one."""
    v = col(value_col).cast("double")
    probs = [float(p) / 100.0 for p in percentiles]
    row = df.filter(v.isNotNull() & ~F.isnan(v)).agg(
        F.percentile_approx(v, F.array(*[F.lit(x) for x in probs]), accuracy).alias("q")
    )
    labels = F.array(*[F.lit(float(p)) for p in percentiles])
    return row.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(labels, F.col("i") + 1).alias("percentile"), F.col("value")
    )
