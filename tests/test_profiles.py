"""Cohort feature groups, condition and drug exports, cohort profiles and the data audit."""

import os

import pytest

from cohortkit.plans import cohort_jobs, cohorts, omop_jobs, profile_jobs, utility_jobs
from helpers import assert_same, duck

CASES = [
    (cohort_jobs.cohort_feature_groups, cohort_jobs.STAYS_WITH_ADMISSION_SQL),
    (profile_jobs.comorbidity_profile, profile_jobs.COMORBIDITY_SQL),
    (profile_jobs.cohort_characteristics, profile_jobs.COHORT_CHARACTERISTICS_SQL),
    (profile_jobs.clinical_data_audit, profile_jobs.CLINICAL_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (omop_jobs.omop_condition, omop_jobs.OMOP_CONDITION_SQL),
    (omop_jobs.omop_drug_exposure, omop_jobs.OMOP_DRUG_EXPOSURE_SQL),
], ids=["condition", "drug_exposure"])
def test_exported_events_match_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    out = job(spark, data_dir)
    key = out.columns[0]
    assert_same(out.select(*duck(data_dir, sql).columns), data_dir, sql)
    assert out.filter(out[key].isNotNull()).select(key).distinct().count() == out.count()


def test_repeated_rows_are_dealt_before_they_are_grouped(spark, monkeypatch):
    """Made-up rows with missing values, NaN and both zeros."""
    monkeypatch.setattr(profile_jobs, "ROWS_PER_GROUPING_TASK", 3)
    rows = [(1, "a", 0.5)] * 3 + [(1, None, float("nan"))] * 2 + [(2, None, 0.0), (2, None, -0.0), (3, "b", None)]
    found = profile_jobs.repeated_rows(spark.createDataFrame(rows, "k int, s string, v double"), len(rows))
    assert sorted(str(tuple(r)) for r in found.collect()) == ["(1, 'a', 0.5)", "(1, 'a', 0.5)", "(1, None, nan)", "(2, None, 0.0)"]
    above, below = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].split("Exchange hashpartitioning(__hash")
    assert "Aggregate" in above and "Aggregate" not in below and "Exchange" not in above + below


def test_measurements_need_admissions(spark, sf_small):
    with pytest.raises(ValueError):
        cohort_jobs.cohort_of(spark, sf_small, groups=("measurements",))
    with pytest.raises(ValueError):
        cohorts.build_cohort(None, None, groups=("weather",))


def test_marginal_gaps(spark):
    schema = "kind string, x double"
    a = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, None), ("A", float("nan"))], schema)
    b = spark.createDataFrame([("a", 1.0), ("a", 3.0)], schema)
    got = {r["column_name"]: tuple(r)[1:] for r in profile_jobs.marginal_gaps(a, b, ["kind"]).collect()}
    assert got == {"kind": (0.5, 0.25, 0.0), "x": (0.5, 0.5, 0.0)}
    swapped = {r["column_name"]: r["gap"] for r in profile_jobs.marginal_gaps(b, a, ["kind"]).collect()}
    assert swapped == {"kind": 0.5, "x": 0.5}
    assert {r["gap"] for r in profile_jobs.marginal_gaps(a, a.union(a), ["kind"]).collect()} == {0.0}
    assert {r["gap"] for r in profile_jobs.marginal_gaps(a, b.limit(0), ["kind"]).collect()} == {None}


def test_training_comparison(spark):
    # Made-up rows: death follows age on the real side; synthetic rows hold one class.
    real = spark.range(40).selectExpr("id", "if(id = 39, NULL, id) AS age", "if(id % 2 = 0, 'M', 'm') AS gender", "int(id >= 20) AS died")
    twin, survivors = real.drop("id"), real.drop("id").withColumn("died", real["died"] * 0)
    rows = {r["trained_on"]: r for r in utility_jobs.compare_training(real, twin, "id", "died", ["gender"]).collect()}
    assert rows["real"]["n_train"] == 27 and rows["synthetic"]["n_train"] == 39
    assert rows["real"]["n_test"] == rows["synthetic"]["n_test"] == 12
    assert rows["real"]["roc_auc"] > 0.9 and rows["synthetic"]["roc_auc"] > 0.9
    rows = {r["trained_on"]: r for r in utility_jobs.compare_training(real, survivors, "id", "died", ["gender"]).collect()}
    assert rows["synthetic"]["roc_auc"] is None and rows["real"]["roc_auc"] > 0.9
