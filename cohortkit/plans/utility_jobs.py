"""Whether synthetic visits can replace real ones for training a model, and whether a model can
tell the two apart."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col
from cohortkit.operators import encoding, models, sampling
from cohortkit.operators import relational as rel
from cohortkit.operators.imputation import mark_missing
from cohortkit.operators.metrics import roc_auc
from cohortkit.operators.ranking import seeded_hash
from cohortkit.operators.risk_model import labelled_features, prepare_features, score_risk
from cohortkit.plans.experiments import modelling_frame
from cohortkit.plans.feature_jobs import DISCRETE_COLUMNS
from cohortkit.plans.quality_jobs import real_visits
from cohortkit.session import Tables, materialize

RESULT = "trained_on string, n_train bigint, n_test bigint, roc_auc double"
DETECTION = "n_real long, n_synthetic long, roc_auc double"


def compare_training(real: DataFrame, synthetic: DataFrame, key: str, label: str, discrete) -> DataFrame:
    """Fit one logistic regression on real and one on synthetic rows, and test both on the
    same held-out 30% of the real rows. Rows with a missing value are dropped first. The AUC
    is NULL where the training rows or the test rows hold one class only."""
    features = [c for c in real.columns if c not in (key, label)]
    discrete = [c for c in discrete if c in features]
    real, synthetic = rel.drop_missing(real), rel.drop_missing(synthetic.select(*features, label))
    vocabulary = encoding.fit_vocabulary([real, synthetic], discrete)

    def encoded(df: DataFrame, keep: list) -> tuple[DataFrame, list[str], dict[str, str]]:
        return modelling_frame(encoding.one_hot(df, discrete, vocabulary), keep)

    rows, names, mapping = encoded(real, [key, label])
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if sizes and min(sizes.values()) > 1:
        split = materialize(sampling.split_stratified(rows, [key], label, 0.7, seed=0), "split")
    else:  # a class of one row can't be on both sides
        split = materialize(sampling.split_random(rows, [key], 0.7, seed=0), "split")
    test = split.filter("split = 'test'").select(label, *names)
    sides = {"real": split.filter("split = 'train'").select(label, *names),
             "synthetic": materialize(encoded(synthetic, [label])[0].select(label, *names), "synthetic")}
    numeric = [mapping[c] for c in features if c not in discrete]
    tested = {r[0]: r[1] for r in test.groupBy(label).count().collect()}
    out = []
    for side, train in sides.items():
        known = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
        auc = None
        if len(known) == len(tested) == 2:
            scaler = encoding.fit_scaler(train, numeric)
            model, labels = models.fit_classifier(scaler.transform(train), names, label)
            scored = models.predict(model, scaler.transform(test), names, label, labels)
            auc = roc_auc(scored.withColumn("__p1", F.get(col("__proba"), 1)), "__label", "__p1", positive=1.0).first()[0]
        out.append((side, sum(known.values()), sum(tested.values()), auc))
    return real.sparkSession.createDataFrame(out, RESULT)


def synthetic_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death models trained on real heart-failure stays and on synthetic visits, compared."""
    synthetic = Tables(spark, data_dir).synthetic_visits
    real = real_visits(spark, data_dir, synthetic)
    return compare_training(real, synthetic, "hadm_id", "hospital_expire_flag", DISCRETE_COLUMNS)


def detect_synthetic(real: DataFrame, synthetic: DataFrame, discrete, folds: int = 5, seed: int = 0) -> DataFrame:
    """How well a random forest tells ``synthetic`` rows from ``real`` ones, in one row: both
    counts and the ROC AUC, 0.5 for rows that can't be told apart and 1 for ones that always can.

    Both tables have the same columns, and all rows take part; a missing value may give a row
    away. Both kinds weigh the same. Equal rows share a fold, and each row is scored by a forest
    that learned from the other folds. The AUC is NULL if one of them lacked a kind.
    """
    numeric = [c for c in real.columns if c not in discrete]
    rows = real.withColumn("__synthetic", F.lit(0)).unionByName(synthetic.withColumn("__synthetic", F.lit(1)))
    marked, numbers, texts = mark_missing(rows, numeric, discrete)
    fold = F.pmod(seeded_hash(seed, [*numbers, *texts]), F.lit(folds)).cast("int")
    marked = materialize(marked.select(*numbers, *texts, "__synthetic", fold.alias("__fold")), "both-kinds")
    sizes = {(r[0], r[1]): r[2] for r in marked.groupBy("__fold", "__synthetic").count().collect()}
    totals = [sum(n for (_, kind), n in sizes.items() if kind == k) for k in (0, 1)]
    scored = []
    for i in range(folds):
        learned = [totals[kind] - sizes.get((i, kind), 0) for kind in (0, 1)]
        if not all(learned):
            return real.sparkSession.createDataFrame([(*totals, None)], DETECTION)
        weight = F.when(col("__synthetic") == 1, sum(learned) / (2 * learned[1])).otherwise(sum(learned) / (2 * learned[0]))
        train = marked.filter(col("__fold") != i).withColumn("__weight", weight)
        preparation = prepare_features(train, numbers, texts)
        forest = RandomForestClassifier(featuresCol="__features", labelCol="__label", weightCol="__weight", numTrees=40, maxDepth=8, seed=seed)
        model = PipelineModel([*preparation.stages, forest.fit(labelled_features(train, preparation, numbers, texts, "__synthetic"))])
        scored.append(score_risk(marked.filter(col("__fold") == i), model, numbers, texts).select("__synthetic", "risk"))
    scores = materialize(reduce(DataFrame.unionByName, scored), "detection-scores")
    return real.sparkSession.createDataFrame([(*totals, roc_auc(scores, "__synthetic", "risk").first()[0])], DETECTION)


def synthetic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well synthetic visits can be told from real heart-failure stays."""
    synthetic = Tables(spark, data_dir).synthetic_visits
    real = real_visits(spark, data_dir, synthetic).drop("hadm_id")
    return detect_synthetic(real, synthetic.drop("synth_id"), DISCRETE_COLUMNS)
