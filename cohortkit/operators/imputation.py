"""Estimates for missing numbers, learned from the rows that have them."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, nan_to_null
from cohortkit.operators.ranking import seeded_hash
from cohortkit.operators.risk_model import feature_columns, labelled_features, prepare_features

ERRORS = "column_name string, n_tested long, mean_error double, median_error double"


def mark_missing(df: DataFrame, numeric, categorical) -> tuple[DataFrame, list[str], list[str]]:
    """``df`` with complete copies of the features, for models that can't take NULL: a missing
    number is 0 with a flag beside it, missing text a value of its own. NaN counts as missing.
    Also returns the names of the numeric and the categorical copies."""
    numbers = {f"__v{i}": nan_to_null(col(c).cast("double")) for i, c in enumerate(numeric)}
    flags = {f"{name}_missing": value.isNull().cast("double") for name, value in numbers.items()}
    texts = {f"__t{i}": F.coalesce(F.concat(F.lit("="), col(c).cast("string")), F.lit("missing")) for i, c in enumerate(categorical)}
    filled = {name: F.coalesce(value, F.lit(0.0)) for name, value in numbers.items()}
    return df.select("*", *[c.alias(name) for name, c in {**filled, **flags, **texts}.items()]), [*filled, *flags], list(texts)


def _estimate(df: DataFrame, known: DataFrame, target: str, numeric, categorical) -> DataFrame:
    """``df`` with ``__estimate``, by a forest that learned ``target`` from the rows of ``known``.

    Values more than three quartile ranges outside the quartiles, often errors of entry, count
    as that far out, so that they pull others less. No forest is needed for a single value."""
    value = col(target).cast("double")
    low, high, (q1, q3) = known.agg(F.min(value), F.max(value), F.percentile(value, F.array(F.lit(0.25), F.lit(0.75)))).first()
    if low == high:
        return df.withColumn("__estimate", F.lit(low))
    far = 3 * (q3 - q1)
    marked, numbers, texts = mark_missing(known, numeric, categorical)
    marked = marked.withColumn("__target", F.greatest(F.lit(q1 - far), F.least(F.lit(q3 + far), value)))
    preparation = prepare_features(marked, numbers, texts)
    forest = RandomForestRegressor(featuresCol="__features", labelCol="__label", predictionCol="__estimate", numTrees=30, maxDepth=6,
                                   minInstancesPerNode=5, featureSubsetStrategy="all", seed=0)
    model = PipelineModel([*preparation.stages, forest.fit(labelled_features(marked, preparation, numbers, texts, "__target"))])
    return model.transform(feature_columns(*mark_missing(df, numeric, categorical))).select(*[col(c) for c in df.columns], "__estimate")


def impute(df: DataFrame, targets, numeric, categorical, group: str, filled_col: str = "n_filled") -> tuple[DataFrame, DataFrame]:
    """``df`` with the missing values (NULL or NaN) of ``targets`` estimated, and the errors.

    A value is estimated by a random forest from the row's other features, of which any may be
    missing, and lies between the least and the greatest known value of its column. Known
    values stay as they are; a column without any stays NULL. ``filled_col`` counts the
    estimates of a row. ``df`` is read several times, so it should be a stored table.

    The errors have one row per target: the mean absolute error on a fifth of the ``group``
    values (such as patients) by a forest that learned from the others, beside that of always
    taking the others' median. They are NULL if either part has no known value.
    """
    spark = df.sparkSession
    original = {t: nan_to_null(col(f"__known_{t}")) for t in targets}
    # Estimates use the values as they came, never other estimates.
    out = df.select("*", *[col(t).cast("double").alias(f"__known_{t}") for t in targets])
    left_out = F.pmod(seeded_hash(0, [group]), F.lit(5)) == 0
    errors, n_filled = [], []
    for target in targets:
        others = [c for c in numeric if c != target]
        known = df.filter(nan_to_null(col(target).cast("double")).isNotNull())
        low, high = known.agg(F.min(col(target).cast("double")), F.max(col(target).cast("double"))).first()
        if low is None:
            errors.append((target, 0, None, None))
            out = out.withColumn(f"__new_{target}", F.lit(None).cast("double"))
            continue
        train, test = known.filter(~left_out), known.filter(left_out)
        median = train.agg(F.median(col(target).cast("double"))).first()[0]
        n, by_model, by_median = test.count(), None, None
        if median is not None and n:
            actual = col(target).cast("double")
            by_model, by_median = _estimate(test, train, target, others, categorical).agg(
                F.avg(F.abs(actual - F.col("__estimate"))), F.avg(F.abs(actual - F.lit(median)))).first()
        errors.append((target, n, by_model, by_median))
        within = F.greatest(F.lit(low), F.least(F.lit(high), F.col("__estimate")))
        out = _estimate(out, known, target, others, categorical).withColumn(
            f"__new_{target}", F.coalesce(original[target], within)).drop("__estimate")
        n_filled.append(original[target].isNull().cast("int"))
    filled = [col(f"__new_{c}").alias(c) if c in targets else col(c) for c in df.columns]
    return out.select(*filled, reduce(lambda a, b: a + b, n_filled, F.lit(0)).alias(filled_col)), spark.createDataFrame(errors, ERRORS)
