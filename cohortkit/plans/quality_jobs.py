"""Evaluation-metric and synthetic-data quality jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, hours_between, is_missing
from cohortkit.operators import association, encoding, metrics, neighbours, sampling
from cohortkit.plans.cohort_jobs import cohort_of
from cohortkit.plans.feature_jobs import DISCRETE_COLUMNS
from cohortkit.session import Tables, materialize

PERCENTILES = [1, 2, 10, 25, 50]
KNN_FEATURES = ["age", "n_diagnoses", "los_hours"]


def _stay_hours(t: Tables) -> DataFrame:
    return t.admissions.select(hours_between(col("admittime"), col("dischtime")).alias("los_hours"))


def percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated percentiles 1, 2, 10, 25 and 50 of stay length in hours."""
    return metrics.exact_percentiles(_stay_hours(Tables(spark, data_dir)), "los_hours", PERCENTILES)


STAY_HOURS_PERCENTILES_SQL = """
WITH v AS (SELECT epoch_us(dischtime - admittime) / 3600e6 AS h FROM admissions WHERE dischtime IS NOT NULL),
q AS (SELECT quantile_cont(h, [0.01, 0.02, 0.1, 0.25, 0.5]) AS qs FROM v)
SELECT unnest([1.0, 2.0, 10.0, 25.0, 50.0]) AS percentile, unnest(qs) AS value FROM q
"""


def percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of stay length from a mergeable sketch (rank error 1e-4)."""
    return metrics.approx_percentiles(_stay_hours(Tables(spark, data_dir)), "los_hours", PERCENTILES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of hours of stay as a score for in-hospital death of synthetic visits."""
    return metrics.roc_auc(Tables(spark, data_dir).synthetic_visits, "hospital_expire_flag", "los_hours")


LOS_DEATH_AUC_SQL = """
WITH p AS (SELECT los_hours AS s FROM synthetic_visits WHERE hospital_expire_flag = 1),
n AS (SELECT los_hours AS s FROM synthetic_visits WHERE hospital_expire_flag = 0)
SELECT CASE WHEN (SELECT count(*) FROM p) = 0 OR (SELECT count(*) FROM n) = 0 THEN NULL ELSE
  (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) FROM p, n)
  / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS roc_auc
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of hours of stay against in-hospital death, with the trapezoid area."""
    return metrics.roc_curve(Tables(spark, data_dir).synthetic_visits, "hospital_expire_flag", "los_hours")


def spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of age and hours of stay of synthetic visits."""
    sv = Tables(spark, data_dir).synthetic_visits
    value = association.spearman(sv, "age", "los_hours")
    return spark.createDataFrame([(value,)], "spearman double")


AGE_HOURS_SPEARMAN_SQL = """
WITH r AS (SELECT rank() OVER (ORDER BY age) + (count(*) OVER (PARTITION BY age) - 1) / 2.0 AS ra,
  rank() OVER (ORDER BY los_hours) + (count(*) OVER (PARTITION BY los_hours) - 1) / 2.0 AS rb,
  age, los_hours FROM synthetic_visits)
SELECT CASE WHEN count(*) FILTER (WHERE age IS NULL OR los_hours IS NULL OR isnan(los_hours)) > 0 THEN NULL
  WHEN stddev_pop(ra) = 0 OR stddev_pop(rb) = 0 THEN NULL
  ELSE covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END AS spearman FROM r
"""


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V of admission type and insurance of synthetic visits."""
    value = association.cramers_v(Tables(spark, data_dir).synthetic_visits, "admission_type", "insurance")
    return spark.createDataFrame([(value,)], "cramers_v double")


TYPE_INSURANCE_CRAMERS_V_SQL = """
WITH o AS (SELECT admission_type AS a, insurance AS b, count(*) AS n FROM synthetic_visits GROUP BY ALL),
ra AS (SELECT a, sum(n) AS r FROM o GROUP BY a), cb AS (SELECT b, sum(n) AS c FROM o GROUP BY b),
t AS (SELECT sum(n) AS total FROM o),
cells AS (SELECT ra.a, cb.b, ra.r, cb.c, coalesce(o.n, 0) AS n FROM ra CROSS JOIN cb
  LEFT JOIN o ON o.a IS NOT DISTINCT FROM ra.a AND o.b IS NOT DISTINCT FROM cb.b),
chi AS (SELECT sum(power(n - r * c / t.total, 2) / (r * c / t.total)) AS chi2, any_value(t.total) AS total
  FROM cells, t)
SELECT CASE WHEN least((SELECT count(*) FROM ra), (SELECT count(*) FROM cb)) - 1 = 0 THEN NULL
  ELSE sqrt(chi2 / total / (least((SELECT count(*) FROM ra), (SELECT count(*) FROM cb)) - 1)) END AS cramers_v FROM chi
"""


def correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the variance of hours of stay explained by the admission type."""
    value = association.correlation_ratio(Tables(spark, data_dir).synthetic_visits, "admission_type", "los_hours")
    return spark.createDataFrame([(value,)], "correlation_ratio double")


TYPE_HOURS_ETA_SQL = """
WITH g AS (SELECT admission_type, count(*) AS n, avg(los_hours) AS m FROM synthetic_visits GROUP BY admission_type),
o AS (SELECT avg(los_hours) AS mu FROM synthetic_visits),
bad AS (SELECT count(*) AS k FROM synthetic_visits WHERE los_hours IS NULL OR isnan(los_hours)),
num AS (SELECT sum(n * power(m - mu, 2)) AS between_ss FROM g, o),
den AS (SELECT sum(power(los_hours - mu, 2)) AS total_ss FROM synthetic_visits, o)
SELECT CASE WHEN (SELECT k FROM bad) > 0 THEN NULL WHEN total_ss = 0 THEN 0.0 ELSE between_ss / total_ss END
  AS correlation_ratio FROM num, den
"""


def mixed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association matrix over all synthetic visit columns but the id."""
    sv = Tables(spark, data_dir).synthetic_visits.drop("synth_id")
    return association.mixed_correlation(sv, DISCRETE_COLUMNS)


def domain_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of synthetic visits with plausible age, stay length and BMI."""
    sv = Tables(spark, data_dir).synthetic_visits
    return association.domain_constraint(sv, "age >= 18 and age <= 91 and los_hours >= 0 and bmi > 10")


PLAUSIBLE_SHARE_SQL = """
SELECT avg(CASE WHEN coalesce(age >= 18 AND age <= 91 AND los_hours >= 0 AND bmi > 10 AND NOT isnan(bmi)
  AND NOT isnan(los_hours), false) THEN 1.0 ELSE 0.0 END) AS domain_constraint_score FROM synthetic_visits
"""


def knn_query_rows(t: Tables) -> DataFrame:
    """Stays with age, diagnosis count and hours of stay, complete in all three."""
    n_diag = t.diagnoses_icd.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_diagnoses"))
    stays = t.admissions.join(t.patients.select("subject_id", col("anchor_age").alias("age")), "subject_id", "inner")
    stays = stays.join(n_diag, "hadm_id", "inner")
    stays = stays.select("hadm_id", "age", "n_diagnoses", hours_between(col("admittime"), col("dischtime"))
                         .alias("los_hours"))
    return stays.filter(reduce(lambda a, b: a & b, [col(c).isNotNull() for c in KNN_FEATURES]))


def knn_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distances from each stay to its two nearest synthetic visits."""
    t = Tables(spark, data_dir)
    return neighbours.knn_distances(knn_query_rows(t), t.synthetic_visits.select(*KNN_FEATURES), KNN_FEATURES,
                                    "hadm_id")


def knn_distances_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate two-nearest distances from stays to synthetic visits."""
    t = Tables(spark, data_dir)
    return neighbours.knn_distances_approx(knn_query_rows(t), t.synthetic_visits.select(*KNN_FEATURES),
                                           KNN_FEATURES, "hadm_id")


def real_visits(spark: SparkSession, data_dir: str, synthetic: DataFrame) -> DataFrame:
    """Cohort stays projected onto the synthetic visit columns, keyed by ``hadm_id``."""
    cohort = materialize(cohort_of(spark, data_dir), "cohort")
    cols = [c for c in synthetic.columns if c != "synth_id"]
    return cohort.select("hadm_id", *[col(c).cast(synthetic.schema[c].dataType).alias(c) for c in cols])


def nndr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour distance ratios of real training and holdout stays against
    synthetic visits, at percentiles 1, 2, 10, 25 and 50."""
    t = Tables(spark, data_dir)
    synth = t.synthetic_visits
    real = real_visits(spark, data_dir, synth)
    return nndr_table(real, synth.withColumnRenamed("synth_id", "__sid"), "hadm_id", DISCRETE_COLUMNS, PERCENTILES)


def nndr_table(real: DataFrame, synth: DataFrame, key: str, discrete, pcts, seed: int = 0) -> DataFrame:
    """NNDR percentiles: rows with a missing numeric value are dropped and ``real`` is
    split 70/30 by seeded key hash into training and holdout rows."""
    numeric = [c for c in real.columns if c != key and c not in discrete]
    real, synth = _complete(real, numeric), _complete(synth, numeric)
    split = materialize(sampling.split_random(real, [key], train_size=0.7, seed=seed), "nndr-split")
    train = split.filter(col("split") == "train").drop("split")
    hold = split.filter(col("split") == "test").drop("split")
    return nndr_scores(train, hold, synth, key, discrete, pcts)


def _complete(df: DataFrame, numeric) -> DataFrame:
    if not numeric:
        return df
    return df.filter(~reduce(lambda a, b: a | b, [is_missing(df, c) for c in numeric]))


def nndr_scores(train: DataFrame, hold: DataFrame, synth: DataFrame, key: str, discrete, pcts) -> DataFrame:
    """Distance ratios of training and holdout rows to their two nearest synthetic rows.

    Discrete columns are one-hot encoded with a vocabulary from all three tables, and
    every resulting column is z-scored with the training means and population
    deviations (0 for a constant column). Undefined 0/0 ratios are skipped. ``synth``
    carries its id in ``__sid``. Returns rows 'NNDR train', 'NNDR holdout' and
    'NNDR ratio' (train over holdout) with one column per percentile.
    """
    cols = [c for c in train.columns if c != key]
    numeric = [c for c in cols if c not in discrete]
    synth = synth.select("__sid", *cols)
    vocab = encoding.fit_vocabulary([train, hold, synth], discrete)

    def encode(df: DataFrame, id_col: str) -> DataFrame:
        numbers = df.select(id_col, *[col(c).cast("double").alias(c) if c in numeric else col(c) for c in cols])
        return encoding.one_hot(numbers, discrete, vocab)

    # Indicator names may differ only in case, so features go by position from here on.
    width = len(encode(train, key).columns) - 1
    features = [f"__f{i}" for i in range(width)]
    train_e, hold_e = encode(train, key).toDF(key, *features), encode(hold, key).toDF(key, *features)
    synth_e = encode(synth, "__sid").toDF("__sid", *features)
    scaler = encoding.fit_scaler(train_e, features)
    train_z, hold_z, synth_z = scaler.transform(train_e), scaler.transform(hold_e), scaler.transform(synth_e)
    refs = synth_z.select(*features)
    # Training and holdout rows (disjoint keys) go through one neighbour search; the ratio
    # of each row is then tagged with its side again.
    queries = train_z.unionByName(hold_z)
    sides = train_z.select(key, F.lit("NNDR train").alias("__side")).unionByName(
        hold_z.select(key, F.lit("NNDR holdout").alias("__side")))
    d = materialize(neighbours.knn_distances(queries, refs, features, key).join(sides, key, "inner"), "nndr")
    ratios = d.filter(F.col("d2") > 0).select("__side", (F.col("d1") / F.col("d2")).alias("r"))
    rows = {}
    for name in ("NNDR train", "NNDR holdout"):
        side = ratios.filter(F.col("__side") == name)
        rows[name] = {r["percentile"]: r["value"] for r in metrics.exact_percentiles(side, "r", pcts).collect()}

    def quotient(p):
        a, b = rows["NNDR train"].get(float(p)), rows["NNDR holdout"].get(float(p))
        return a / b if a is not None and b else None

    out = [("NNDR train", *[rows["NNDR train"].get(float(p)) for p in pcts]),
           ("NNDR holdout", *[rows["NNDR holdout"].get(float(p)) for p in pcts]),
           ("NNDR ratio", *[quotient(p) for p in pcts])]
    schema = "metric string, " + ", ".join(f"percentile_{p} double" for p in pcts)
    return train.sparkSession.createDataFrame(out, schema)


def synthetic_fidelity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise associations of real cohort stays next to those of synthetic visits."""
    t = Tables(spark, data_dir)
    synth = t.synthetic_visits.drop("synth_id")
    real = real_visits(spark, data_dir, t.synthetic_visits).drop("hadm_id")
    r = association.mixed_correlation(real, DISCRETE_COLUMNS).withColumnRenamed("value", "real_value")
    s = association.mixed_correlation(synth, DISCRETE_COLUMNS).select(
        "column_a", "column_b", col("value").alias("synthetic_value"))
    both = r.join(s, ["column_a", "column_b"], "inner")
    return both.select("column_a", "column_b", "method", "real_value", "synthetic_value",
                       F.abs(col("real_value") - col("synthetic_value")).alias("abs_diff"))
