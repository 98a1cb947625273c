"""Disease order, survival, matching, odds ratios, imputation, drug eras and synthetic detection.
All small tables are made up for the tests."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from cohortkit.operators.imputation import impute
from cohortkit.operators.matching import match_controls, pair_counts
from cohortkit.operators.odds import odds_ratios
from cohortkit.operators.omop import omop_drug_era
from cohortkit.operators.survival import kaplan_meier
from cohortkit.plans import omop_jobs, study_jobs, utility_jobs
from helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (study_jobs.disease_trajectories, study_jobs.DISEASE_TRAJECTORIES_SQL),
    (study_jobs.survival_after_discharge, study_jobs.SURVIVAL_AFTER_DISCHARGE_SQL),
    (omop_jobs.omop_drug_era, omop_jobs.OMOP_DRUG_ERA_SQL),
], ids=["trajectories", "survival", "drug_era"])
def test_study_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    out = job(spark, data_dir)
    assert_same(out.select(*duck(data_dir, sql).columns), data_dir, sql)


def test_survival_by_hand(spark):
    rows = spark.createDataFrame([("F", 10, True), ("F", 10, False), ("F", 40, True), ("F", 50, False), (None, 5, False)],
                                 "sex string, day int, dead boolean")
    got = {(r["sex"], r["day"]): tuple(r)[2:] for r in kaplan_meier(rows, "sex", "day", "dead", [9, 10, 40, 60]).collect()}
    assert got["F", 9] == (4, 4, 0, 1.0) and got["F", 10] == (4, 4, 1, 0.75)
    assert got["F", 40] == (4, 2, 2, 0.375) and got["F", 60] == (4, 0, 2, 0.375)
    assert got[None, 60] == (1, 0, 0, 1.0)


def test_drug_eras_by_hand(spark):
    rows = spark.createDataFrame([
        (1, " Aspirin", "2100-01-01", "2100-01-20"), (1, "ASPIRIN ", "2100-01-05", "2100-01-06"), (1, "aspirin", "2100-02-19", None),
        (1, "aspirin", "2100-03-22", "2100-03-01"), (1, None, "2100-01-01", None), (2, "aspirin", "2100-01-01", None)],
        "person_id long, drug_source_value string, s string, e string").selectExpr(
        "person_id", "drug_source_value", "date(s) AS drug_exposure_start_date", "date(e) AS drug_exposure_end_date")
    out = omop_drug_era(rows).collect()
    got = {(r["person_id"], r["drug_source_value"], str(r["drug_era_start_date"])): (
        str(r["drug_era_end_date"]), r["drug_exposure_count"], r["gap_days"]) for r in out}
    assert got == {(1, "aspirin", "2100-01-01"): ("2100-02-19", 3, 29), (1, "aspirin", "2100-03-22"): ("2100-03-22", 1, 0),
                   (1, None, "2100-01-01"): ("2100-01-01", 1, 0), (2, "aspirin", "2100-01-01"): ("2100-01-01", 1, 0)}
    assert len({r["drug_era_id"] for r in out}) == 4


def most_pairs(cases, controls, reach):
    """The size of the largest pairing, trying every case for itself."""
    taken = {}

    def place(case, seen):
        for i, control in enumerate(controls):
            if abs(cases[case] - control) <= reach and i not in seen:
                seen.add(i)
                if i not in taken or place(taken[i], seen):
                    taken[i] = case
                    return True
        return False

    return sum(place(case, set()) for case in range(len(cases)))


AGES = st.lists(st.integers(18, 30), max_size=12)


@settings(max_examples=300, deadline=None)
@given(AGES, AGES, st.integers(0, 3))
def test_no_other_pairing_serves_more_cases(cases, controls, reach):
    counted = [{v: side.count(v) for v in side} for side in (cases, controls)]
    paired = pair_counts(*counted, reach)
    assert sum(paired.values()) == most_pairs(cases, controls, reach)
    for side, counts in enumerate(counted):
        for value, n in counts.items():
            assert sum(m for pair, m in paired.items() if pair[side] == value) <= n
    assert all(n > 0 and abs(a - b) <= reach for (a, b), n in paired.items())


def test_matched_people(spark):
    rng = np.random.default_rng(1)
    people = [(i, [None, "F", "M", "m"][rng.integers(4)], int(rng.integers(18, 40)), bool(rng.random() < 0.4)) for i in range(300)]
    frame = spark.createDataFrame(people, "id long, sex string, age int, died boolean")
    found = match_controls(frame, "id", "died", ["sex"], "age", 2).collect()
    by_id = {p[0]: p for p in people}
    assert sorted(r["id"] for r in found) == [p[0] for p in people if p[3]]
    pairs = [r for r in found if r["control_id"] is not None]
    assert len({r["control_id"] for r in pairs}) == len(pairs)
    for r in pairs:
        case, control = by_id[r["id"]], by_id[r["control_id"]]
        assert not control[3] and case[1] == control[1] is not None and control[2] - case[2] == r["gap"] and abs(r["gap"]) <= 2
    assert len(pairs) == sum(most_pairs(*[[p[2] for p in people if p[1] == sex and p[3] is died] for died in (True, False)], 2)
                             for sex in ("F", "M", "m"))
    again = match_controls(frame.orderBy("age").repartition(5), "id", "died", ["sex"], "age", 2).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert match_controls(frame.limit(0), "id", "died", ["sex"], "age", 2).collect() == []


def test_matched_controls_job(spark, sf_small):
    found = study_jobs.matched_controls(spark, sf_small)
    assert found.columns == ["subject_id", "control_id", "age_gap"]
    died = duck(sf_small, "SELECT DISTINCT subject_id FROM admissions SEMI JOIN (FROM patients WHERE anchor_age >= 18) USING (subject_id) "
                          "WHERE hospital_expire_flag = 1")
    assert sorted(r["subject_id"] for r in found.collect()) == sorted(died["subject_id"])


def test_odds_ratio_of_one_binary_feature_has_a_closed_form(spark):
    a, b, c, d = 20, 30, 15, 60  # exposed and ill, exposed and well, others ill, others well
    rows = spark.createDataFrame([(1, 1)] * a + [(0, 1)] * b + [(1, 0)] * c + [(0, 0)] * d, "ill int, exposed int")
    got = odds_ratios(rows, "ill", [], ["exposed"]).first()
    error = math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    assert got["n"] == 125 and got["odds_ratio"] == pytest.approx(a * d / (b * c))
    assert got["ci_low"] == pytest.approx(a * d / (b * c) * math.exp(-1.96 * error), rel=1e-6)
    assert got["p_value"] == pytest.approx(math.erfc(math.log(a * d / (b * c)) / error / math.sqrt(2)), rel=1e-6)


def test_odds_ratios_equal_a_general_linear_fit(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 2)) * [3, 0.1] + [50, 7]
    ill = rng.random(500) < 1 / (1 + np.exp(-(x[:, 0] - 52) / 2 + (x[:, 1] - 7) * 5))
    rows = spark.createDataFrame(pd.DataFrame({"ill": ill.astype(int), "a": x[:, 0], "b": x[:, 1]}))
    got = odds_ratios(rows, "ill", ["a", "b"]).collect()
    fit = GeneralizedLinearRegression(family="binomial", labelCol="ill", tol=1e-12).fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows))
    spread = x.std(axis=0)
    for i, r in enumerate(got):
        assert math.log(r["odds_ratio"]) == pytest.approx(fit.coefficients[i] * spread[i], rel=1e-5)
        assert math.log(r["ci_high"] / r["ci_low"]) / 3.92 == pytest.approx(fit.summary.coefficientStandardErrors[i] * spread[i], rel=1e-4)


@pytest.mark.parametrize("rows", [
    [], [(1, 1.0, 2.0)] * 3, [(i % 2, float(i % 2), float(i)) for i in range(40)],
    [(int(i > 20), float(i), float(i % 3)) for i in range(40)], [(i % 2, float(i % 5), 2.0 * (i % 5)) for i in range(40)],
    [(int(i % 4 == 0 and i > 20), float(i > 20), float(i % 7)) for i in range(60)],
], ids=["empty", "one_label", "same_as_label", "separated", "collinear", "one_side_without_deaths"])
def test_odds_ratios_without_a_finite_maximum_are_null(spark, rows):
    got = odds_ratios(spark.createDataFrame(rows, "y int, a double, b double"), "y", ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [(f, len(rows), None, None, None, None) for f in ("a", "b")]


def test_imputation(spark):
    rng = np.random.default_rng(3)
    rows = [(i, i // 2, None if i % 3 == 0 else float("nan") if i % 7 == 0 else 20.0 + (i % 10), None, float(i % 10), ["x", None][i % 2])
            for i in rng.permutation(400).tolist()]
    frame = spark.createDataFrame(rows, "id long, person long, bmi double, never double, hint double, kind string")
    filled, errors = impute(frame, ["bmi", "never"], ["bmi", "never", "hint"], ["kind"], group="person")
    got = {r["id"]: r for r in filled.collect()}
    assert filled.columns == [*frame.columns, "n_filled"] and len(got) == 400
    for i, _, bmi, _, hint, _ in rows:
        if bmi is None or math.isnan(bmi):
            assert got[i]["n_filled"] == 1 and 20 <= got[i]["bmi"] <= 29 and abs(got[i]["bmi"] - 20 - hint) < 2
        else:
            assert (got[i]["bmi"], got[i]["n_filled"]) == (bmi, 0)
        assert got[i]["never"] is None
    error = {r["column_name"]: r for r in errors.collect()}
    assert error["bmi"]["mean_error"] < error["bmi"]["median_error"] / 2
    assert tuple(error["never"]) == ("never", 0, None, None)
    one = spark.createDataFrame([(1, 1, 25.0, None), (2, 2, None, "a")], "id long, person long, bmi double, kind string")
    assert [r["bmi"] for r in impute(one, ["bmi"], ["bmi"], ["kind"], group="person")[0].collect()] == [25.0, 25.0]


def test_imputed_stays(spark, sf_small):
    got = study_jobs.impute_vitals(spark, sf_small).toPandas()
    assert len(got) == len(duck(sf_small, "FROM admissions SEMI JOIN (FROM patients WHERE anchor_age >= 18) USING (subject_id)"))
    assert got["bmi"].notna().all() and got["hadm_id"].is_unique and set(got["n_filled"]) <= {0, 1, 2, 3}


def test_synthetic_detection(spark):
    rng = np.random.default_rng(4)
    # Single columns look alike; only together do they tell the kinds apart.
    sides = [(int(a), float(a + rng.normal() / 10)) for a in rng.integers(0, 2, size=1200)]
    real = spark.createDataFrame([(n, "xy"[a]) for a, n in sides[:600]], "n double, t string")
    crossed = spark.createDataFrame([(n, "yx"[a]) for a, n in sides[600:]], "n double, t string")
    detect = utility_jobs.detect_synthetic
    noisy = [spark.createDataFrame([(v, t) for v, t in zip(rng.normal(size=600).tolist(), "ab" * 300)], "n double, t string") for _ in range(2)]
    assert tuple(detect(noisy[0], noisy[0].union(noisy[0]), ["t"]).first()) == (600, 1200, pytest.approx(0.5))
    assert 0.4 < detect(*noisy, ["t"]).first()["roc_auc"] < 0.6
    missing = noisy[1].selectExpr("double('NaN') AS n", "t")
    assert detect(noisy[0], missing, ["t"]).first()["roc_auc"] > 0.99
    assert detect(noisy[0], noisy[1].limit(0), ["t"]).first()["roc_auc"] is None
    assert detect(real, crossed, ["t"]).first()["roc_auc"] > 0.99
