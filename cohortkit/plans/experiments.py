"""Model experiments: from cohort tables to held-out scores.

Training tables are written to the shared work folder once and read back, so the many
fits of a search reuse one materialised input instead of recomputing the cohort plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, day_ordinal
from cohortkit.operators import encoding, models, sampling
from cohortkit.operators import relational as rel
from cohortkit.operators.asof import asof_join
from cohortkit.operators.cohort import diagnosis_count
from cohortkit.operators.metrics import classification_report, roc_auc, roc_curve
from cohortkit.operators.ranking import hash_rank
from cohortkit.plans import cohorts
from cohortkit.plans.cohort_jobs import cohort_of
from cohortkit.session import Tables, materialize, work_path

NUMERIC_MODEL_COLUMNS = ["age", "bmi", "n_diagnoses", "n_medications", "los_hours", "bp_systolic", "bp_diastolic"]
# Inverse regularisation strengths and penalties searched, C varying slowest.
GRID_C = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
GRID_PENALTY = ["l1", "l2"]


def search_grid() -> list[dict]:
    return [{"C": c, "penalty": p} for c in GRID_C for p in GRID_PENALTY]


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort feature matrix, materialised."""
    return materialize(cohorts.cohort_feature_matrix(materialize(cohort_of(spark, data_dir), "cohort")), "features")


def modelling_frame(df: DataFrame, keep) -> tuple[DataFrame, list[str], dict[str, str]]:
    """Rename every column but ``keep`` to ``__f{i}``: indicator names may differ only in
    case, which Spark's name resolution cannot tell apart. Returns the frame, the
    positional feature names and the map from original to positional names."""
    keep = list(keep)
    mapping, names = {}, []
    for c in df.columns:
        if c in keep:
            names.append(c)
        else:
            mapping[c] = f"__f{len(mapping)}"
            names.append(mapping[c])
    return df.toDF(*names), list(mapping.values()), mapping


def _write_scores(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def experiment_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression for in-hospital death on the cohort feature matrix: held-out
    ROC AUC after a stratified 70/30 split, written as a one-cell table."""
    fm = feature_matrix(spark, data_dir)
    if not has_labels(fm, "label"):
        return _write_scores(spark.createDataFrame([(None,)], "ROCAUC double"), "score")
    split = materialize(sampling.split_stratified(fm, ["hadm_id"], "label", 0.7, seed=0), "split")
    train = split.filter(col("split") == "train").drop("split", "subject_id", "hadm_id")
    test = split.filter(col("split") == "test").drop("split", "subject_id", "hadm_id")
    return _write_scores(models.experiment(train, test, "label", "LogisticRegression"), "score")


def experiment_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression of insurance on age, diagnoses and stay length of
    synthetic visits; micro-averaged one-versus-rest ROC AUC on a 70/30 split."""
    feats = ["age", "n_diagnoses", "los_hours"]
    sv = rel.drop_missing(Tables(spark, data_dir).synthetic_visits.select("synth_id", *feats, "insurance"))
    split = materialize(sampling.split_random(sv, ["synth_id"], 0.7, seed=0), "split")
    train = split.filter(col("split") == "train")
    test = split.filter(col("split") == "test")
    return models.experiment(train, test, "insurance", "LogisticRegression", features=feats)


def experiment_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares regression of stay length on age, diagnoses, medications and BMI of
    synthetic visits; RMSE on a 70/30 split."""
    cols = ["age", "n_diagnoses", "n_medications", "bmi", "los_hours"]
    sv = rel.drop_missing(Tables(spark, data_dir).synthetic_visits.select("synth_id", *cols))
    split = materialize(sampling.split_random(sv, ["synth_id"], 0.7, seed=0), "split")
    train = split.filter(col("split") == "train")
    test = split.filter(col("split") == "test")
    return models.experiment(train, test, "los_hours", "LinearRegression", features=cols[:-1])


FOLDS = 5


def stratified_folds(df: DataFrame, key_cols, label: str, n_folds: int = 5, seed: int = 0) -> DataFrame:
    """Add ``fold``: rows of each class dealt round-robin in seeded hash order."""
    sizes = {r[0]: r[1] for r in df.groupBy(col(label)).count().collect()}
    ranked = hash_rank(df, key_cols, seed, by=label, group_sizes=sizes)
    return ranked.withColumn("fold", F.pmod(F.col("__rank") - 1, F.lit(n_folds)).cast("int")).drop("__rank")


def tuned_search(data: DataFrame, key: str, label: str, features, balance_seed: int = 42,
                 scale: bool = True) -> dict:
    """Balance, split 80/20, scale on the training rows, 5-fold grid search, refit."""
    balanced = sampling.balance_classes(data, [key], label, seed=balance_seed)
    split = materialize(sampling.split_random(balanced, [key], train_size=None, test_size=0.2, seed=0), "split")
    train = split.filter(col("split") == "train").drop("split")
    test = split.filter(col("split") == "test").drop("split")
    if scale:
        scaler = encoding.fit_scaler(train, features)
        train, test = scaler.transform(train), scaler.transform(test)
    sizes = [r[1] for r in train.groupBy(col(label)).count().collect()]
    if len(sizes) < 2:
        return None
    train = materialize(stratified_folds(train, [key], label, FOLDS), "folds")
    return {**models.grid_search(train, test, features, label, "fold", search_grid(), n_folds=FOLDS),
            "test": test, "features": features}


def has_labels(df: DataFrame, label: str) -> bool:
    """Whether at least two labels occur; without them scores are undefined and reported as
    NULL. A label with a single row is an error, which the stratified split raises."""
    return df.filter(col(label).isNotNull()).select(col(label)).distinct().count() >= 2


def modelable(df: DataFrame, label: str) -> bool:
    """At least two label classes, each with at least two rows: the least that balancing and a
    search need. Otherwise there is nothing to search, and no result."""
    sizes = [r[1] for r in df.filter(col(label).isNotNull()).groupBy(col(label)).count().collect()]
    return len(sizes) >= 2 and min(sizes) >= 2


GRID_RESULT = "best_C double, best_penalty string, best_cv_f1 double, test_f1_macro double"


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best logistic regression by 5-fold macro F1 on the balanced cohort feature
    matrix, refitted and scored on a held-out 20%. With a single class in the cohort
    nothing can be fitted and the scores are NULL."""
    fm, features, _ = modelling_frame(feature_matrix(spark, data_dir), ["subject_id", "hadm_id", "label"])
    if not modelable(fm, "label"):
        return spark.createDataFrame([(None, None, None, None)], GRID_RESULT)
    res = tuned_search(fm, "hadm_id", "label", features, scale=False)
    if res is None:
        return spark.createDataFrame([(None, None, None, None)], GRID_RESULT)
    best = res["best"]
    return spark.createDataFrame(
        [(float(best["C"]), best["penalty"], float(res["best_cv_f1"]), float(res["test_f1_macro"]))], GRID_RESULT)


REPORT_RESULT = ("row_label string, precision double, recall double, f1 double, support bigint, best_C double, "
                 "best_penalty string, best_cv_f1 double, test_roc_auc double, roc_points array<struct<threshold:double,fpr:double,tpr:double>>")


def _report(spark: SparkSession, res: dict | None, label: str) -> DataFrame:
    """Classification report of the winner on the test rows, with the search result and
    the ROC AUC of its probabilities on every row (no rows when nothing could be fitted)."""
    if res is None:
        return spark.createDataFrame([], REPORT_RESULT)
    model, test, feats, labels = res["model"], res["test"], res["features"], res["labels"]
    scored = models.predict(model, test, feats, label, labels).withColumn("__p1", F.get(F.col("__proba"), 1))
    report = classification_report(scored.withColumn("__y", F.col("__label").cast("int")).withColumn(
        "__yhat", F.col("__prediction").cast("int")), "__y", "__yhat")
    auc = roc_auc(scored, "__label", "__p1", positive=1.0).first()[0]
    # One point for each predicted class, and the origin.
    points = roc_curve(scored, "__label", "__prediction", positive=1.0).select("threshold", "fpr", "tpr").collect()
    curve = F.array(*[F.struct(*[F.lit(p[c]).cast("double").alias(c) for c in ("threshold", "fpr", "tpr")]) for p in points])
    best = res["best"]
    return report.select(
        "*", F.lit(float(best["C"])).alias("best_C"), F.lit(best["penalty"]).alias("best_penalty"),
        F.lit(float(res["best_cv_f1"])).alias("best_cv_f1"), F.lit(auc).cast("double").alias("test_roc_auc"),
        curve.alias("roc_points"),
    )


def _encode_study(table: DataFrame, key: str, label: str, categorical) -> tuple[DataFrame, list]:
    kept = rel.drop_missing(table)
    encoded = encoding.one_hot(kept, list(categorical))
    frame, features, _ = modelling_frame(encoded, [key, label, "subject_id"])
    frame = frame.select(*[col(c).cast("double").alias(c) if c in features else col(c) for c in frame.columns])
    return materialize(frame, "study"), features


def tuned_mortality_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-searched logistic regression for in-hospital death on the balanced
    converted-code study table; the winner's report and ROC AUC on held-out rows."""
    table = cohorts.mortality_study_table(*_study_inputs(spark, data_dir))
    cats = ["gender", "admission_type", "admission_location", "insurance", "ethnicity", "marital_status"]
    data, feats = _encode_study(table, "hadm_id", "target", cats)
    if not modelable(data, "target"):
        return spark.createDataFrame([], REPORT_RESULT)
    return _report(spark, tuned_search(data, "hadm_id", "target", feats), "target")


def readmission_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-searched logistic regression for 14-day readmission of first cohort stays."""
    table = cohorts.readmission_cohort(*_study_inputs(spark, data_dir))
    data, feats = _encode_study(table, "hadm_id", "target", [])
    if not modelable(data, "target"):
        return spark.createDataFrame([], REPORT_RESULT)
    return _report(spark, tuned_search(data, "hadm_id", "target", feats), "target")


def _study_inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.diagnoses_icd, t.icd_crosswalk, t.admissions, t.patients, t.omr, t.prescriptions


def mortality_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-hospital death on the heart-failure cohort: ROC AUC of a scaled logistic
    regression on a stratified 70/30 split, and F1 of class 1 on a balanced sample."""
    fm, features, mapping = modelling_frame(feature_matrix(spark, data_dir), ["subject_id", "hadm_id", "label"])
    numeric = [mapping[c] for c in NUMERIC_MODEL_COLUMNS if c in mapping]

    def run(data: DataFrame):
        split = materialize(sampling.split_stratified(data, ["hadm_id"], "label", 0.7, seed=0), "split")
        train = split.filter(col("split") == "train").drop("split")
        test = split.filter(col("split") == "test").drop("split")
        scaler = encoding.fit_scaler(train, numeric)
        train, test = scaler.transform(train), scaler.transform(test)
        model, labels = models.fit_classifier(train, features, "label")
        return models.predict(model, test, features, "label", labels), train.count(), test.count()

    if not has_labels(fm, "label"):
        n = fm.count()
        n_train = int(0.7 * n)
        return spark.createDataFrame([(None, None, n_train, n - n_train)],
                                     "roc_auc double, f1 double, n_train bigint, n_test bigint")
    scored, n_train, n_test = run(fm)
    auc = roc_auc(scored.withColumn("__p1", F.get(F.col("__proba"), 1)), "__label", "__p1", positive=1.0).first()[0]
    balanced = materialize(sampling.balance_classes(fm, ["hadm_id"], "label", seed=0), "balanced")
    f1 = None
    if modelable(balanced, "label"):
        scored_b, _, _ = run(balanced)
        counts = models.confusion(scored_b, "__label", "__prediction")
        tp, fp, fn = counts.get((1.0, 1.0), 0), counts.get((0.0, 1.0), 0), counts.get((1.0, 0.0), 0)
        f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
    return spark.createDataFrame([(auc, None if f1 is None else float(f1), n_train, n_test)],
                                 "roc_auc double, f1 double, n_train bigint, n_test bigint")


class StepChain:
    """Runs named steps that each write a Parquet table the next step reads.

    Each attempt at a step writes a new folder under the step's folder; an attempt with
    Spark's success marker is read back instead of recomputed, so a rerun after a stop
    resumes at the first unfinished step and nothing written before is removed.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark, self.run_dir, self.count = spark, run_dir.rstrip("/"), 0

    def step(self, name: str, build) -> DataFrame:
        self.count += 1
        folder = f"{self.run_dir}/{self.count:02d}-{name}"
        done = self._finished_attempt(folder)
        if done is None:
            done = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
            build().write.parquet(done)
        return self.spark.read.parquet(done)

    def _finished_attempt(self, folder: str) -> str | None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return None
        for status in fs.listStatus(path):
            attempt = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
                return attempt.toString()
        return None


def run_step_chain(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """The step-by-step death model: cohort ids, counts, admissions, demographics,
    nearest vitals, derived stay length, split pressures, encoding, split, fit, AUC."""
    t = Tables(spark, data_dir)
    chain = StepChain(spark, run_dir)
    s = chain.step("stays", lambda: rel.find_unique_ids(t.diagnoses_icd, ["I50", "428"], "icd_code",
                                                        ["subject_id", "hadm_id"], match_on_first=3))
    meds = rel.count_by(t.prescriptions.select("hadm_id", "pharmacy_id"), "hadm_id", "n_medications")
    s = chain.step("medications", lambda: rel.merge(s, meds, "hadm_id", "left"))
    s = chain.step("admissions", lambda: rel.merge(s, t.admissions.drop("subject_id"), "hadm_id", "left"))
    s = chain.step("patients", lambda: rel.merge(s, t.patients, "subject_id", "left"))
    s = chain.step("diagnoses", lambda: diagnosis_count(s, t.diagnoses_icd))
    for name in ("BMI", "Blood Pressure"):
        vit = rel.extract_measurement(t.omr, name, "startswith")
        s = chain.step(name.replace(" ", "_").lower(), lambda s=s, vit=vit: asof_join(
            s, vit, "admittime", "chartdate", by=["subject_id"], direction="nearest",
            prefer=(("seq_num", "desc"),)).drop("seq_num"))

    def derive():
        d = s.withColumn("admittime", day_ordinal(col("admittime"))).withColumn("dischtime", day_ordinal(col("dischtime")))
        d = rel.combine_features(d, "dischtime", "admittime", "subtract")
        return rel.expand_feature(d, "Blood Pressure", "/", width=2)

    s = chain.step("derived", derive)
    numeric = ["anchor_age", "BMI", "Blood Pressure_0", "Blood Pressure_1", "n_medications", "n_diagnoses",
               "dischtime_subtract_admittime"]
    categorical = ["gender", "admission_type", "admission_location"]

    def encode():
        m = rel.select_features(s, ["hadm_id", *numeric, *categorical, "hospital_expire_flag"])
        m = rel.to_numeric(m, numeric)
        m = encoding.one_hot(m, categorical)
        m = rel.drop_missing(m)
        feats = [c for c in m.columns if c not in ("hadm_id", "hospital_expire_flag")]
        return encoding.standardize(m, feats)

    m = chain.step("matrix", encode)
    if not has_labels(m, "hospital_expire_flag"):
        return chain.step("score", lambda: spark.createDataFrame([(None,)], "ROCAUC double"))
    split = chain.step("split", lambda: sampling.split_stratified(m, ["hadm_id"], "hospital_expire_flag", 0.7, 0))
    train = split.filter(col("split") == "train").drop("split", "hadm_id")
    test = split.filter(col("split") == "test").drop("split", "hadm_id")
    return chain.step("score", lambda: models.experiment(train, test, "hospital_expire_flag", "LogisticRegression"))


def step_chain_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step-by-step run in a fresh folder of the shared work area."""
    return run_step_chain(spark, data_dir, work_path(spark, "steps"))
