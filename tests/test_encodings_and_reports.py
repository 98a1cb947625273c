"""Encodings, profiles and reports checked against pandas computations on the tables."""

import os

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import metrics
from cohortkit.plans import cohort_jobs, feature_jobs, quality_jobs, steps
from cohortkit.session import Tables
from helpers import duck


def _pdf(df):
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expand_feature_width_and_parts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _pdf(steps.expand_feature(spark, data_dir))
    omr = pd.read_parquet(os.path.join(data_dir, "omr.parquet"))
    bp = omr[omr.result_name == "Blood Pressure"]
    parts = bp.result_value.map(lambda v: None if v is None else v.split("/"))
    width = max(len(p) for p in parts if p is not None)
    assert [c for c in got.columns if c.startswith("result_value_")] == [f"result_value_{i}" for i in range(width)]
    assert len(got) == len(bp)
    expect = sorted((tuple((p[i] if p is not None and i < len(p) else None) for i in range(width)) for p in parts),
                    key=str)
    have = [tuple(None if pd.isna(x) else x for x in r)
            for r in got[[f"result_value_{i}" for i in range(width)]].itertuples(index=False)]
    assert sorted(have, key=str) == expect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_columns_counts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["column_name"]: (r["position"], r["non_null"]) for r in steps.profile_columns(spark, data_dir).collect()}
    cols = list(pd.read_parquet(os.path.join(data_dir, "prescriptions.parquet")).columns)
    for i, c in enumerate(cols):
        cond = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c == "doses_per_24_hrs" else "")
        n = int(duck(data_dir, f"SELECT count(*) FILTER (WHERE {cond}) AS n FROM prescriptions")["n"][0])
        assert got[c] == (i + 1, n)


def test_one_hot_matches_value_counts(spark, sf_small):
    got = _pdf(feature_jobs.one_hot(spark, sf_small))
    adm = pd.read_parquet(os.path.join(sf_small, "admissions.parquet"))
    for column in ["marital_status", "insurance"]:
        values = sorted(adm[column].dropna().unique())
        names = [f"{column}_{v}" for v in values] + ([f"{column}_nan"] if adm[column].isna().any() else [])
        assert [c for c in got.columns if c.startswith(column + "_")] == names
        for v in values:
            assert got[f"{column}_{v}"].sum() == (adm[column] == v).sum()


def test_one_hot_shared_has_one_vocabulary(spark, sf_small):
    got = _pdf(feature_jobs.one_hot_shared(spark, sf_small))
    indicator = [c for c in got.columns if c.startswith("admission_type_")]
    assert (got[indicator].sum(axis=1) == 1.0).all()
    assert set(got.source) == {"real", "synthetic"}


def test_auto_encode_places_indicators_in_place(spark, sf_small):
    got = _pdf(feature_jobs.auto_encode(spark, sf_small))
    assert got.columns[:2].tolist() == ["synth_id", "age"] and got.columns[2].startswith("gender_")
    for c in ["age", "bmi", "bp_systolic", "bp_diastolic", "n_diagnoses", "n_medications", "los_hours"]:
        assert c in got.columns
    sv = pd.read_parquet(os.path.join(sf_small, "synthetic_visits.parquet"))
    assert got["bmi"].isna().sum() == sv["bmi"].isna().sum()


def test_cohort_feature_matrix_is_complete_and_one_hot(spark, sf_small):
    fm = _pdf(cohort_jobs.cohort_feature_matrix(spark, sf_small))
    cohort = _pdf(cohort_jobs.build_cohort(spark, sf_small))
    kept = cohort.dropna(subset=["age", "bmi", "admission_type", "admission_location", "insurance", "race",
                                 "marital_status", "gender", "n_diagnoses", "n_medications", "los_hours",
                                 "bp_systolic", "bp_diastolic", "hospital_expire_flag"])
    assert len(fm) == len(kept)
    for group in ["admission_type", "admission_location", "insurance", "race", "marital_status", "gender"]:
        cols = [c for c in fm.columns if c.startswith(group + "_")]
        assert cols and (fm[cols].sum(axis=1) == 1.0).all()


def test_classification_report_against_pandas(spark, sf_small):
    sv = pd.read_parquet(os.path.join(sf_small, "synthetic_visits.parquet"))
    y, p = sv.hospital_expire_flag, (sv.los_hours > 100).astype(int)
    t = Tables(spark, sf_small).synthetic_visits
    from pyspark.sql import functions as F
    got = {r["row_label"]: r for r in metrics.classification_report(
        t.withColumn("pred", F.when(F.col("los_hours") > 100, 1).otherwise(0)), "hospital_expire_flag", "pred").collect()}
    for c in (0, 1):
        tp = ((y == c) & (p == c)).sum()
        prec = tp / (p == c).sum() if (p == c).sum() else 0.0
        rec = tp / (y == c).sum() if (y == c).sum() else 0.0
        assert got[str(c)]["precision"] == pytest.approx(prec)
        assert got[str(c)]["recall"] == pytest.approx(rec)
        assert got[str(c)]["support"] == (y == c).sum()
    assert got["accuracy"]["f1"] == pytest.approx((y == p).mean())


def test_roc_curve_points_and_area(spark, sf_small):
    curve = _pdf(quality_jobs.roc_curve(spark, sf_small))
    sv = pd.read_parquet(os.path.join(sf_small, "synthetic_visits.parquet"))
    s, y = sv.los_hours.to_numpy(), sv.hospital_expire_flag.to_numpy()
    assert len(curve) == len(np.unique(s)) + 1
    first = curve[curve.threshold.isna()]
    assert len(first) == 1 and first.fpr.iloc[0] == 0 and first.tpr.iloc[0] == 0
    for _, r in curve.dropna(subset=["threshold"]).head(20).iterrows():
        assert r.fpr == pytest.approx(((s >= r.threshold) & (y == 0)).sum() / (y == 0).sum())
        assert r.tpr == pytest.approx(((s >= r.threshold) & (y == 1)).sum() / (y == 1).sum())
    auc = quality_jobs.roc_auc(spark, sf_small).first()[0]
    assert curve.auc.iloc[0] == pytest.approx(auc)
