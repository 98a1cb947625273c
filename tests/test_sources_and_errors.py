"""Delimited ingest, typed scans and the errors operators raise up front or at run time."""

import gzip
import os

import pytest

from cohortkit.operators import relational
from cohortkit.sources import files


def test_describe_path():
    assert files.describe_path("/x/admissions.csv.gz") == (",", "gz", "admissions")
    assert files.describe_path("omr.txt") == ("\t", None, "omr")
    with pytest.raises(ValueError):
        files.describe_path("table.parquet")


def test_ingest_tab_separated_keeps_file_order_and_nulls_tokens(spark, tmp_path):
    # Made-up rows with missing-value tokens, a quoted separator and trailing spaces.
    text = "b\ta\tc\n1\tx \t2.5\nNA\t\"y\tz\"\tNaN\n3\tNone\t-1\n"
    path = tmp_path / "sample.txt.gz"
    with gzip.open(path, "wt") as fh:
        fh.write(text)
    out = files.ingest_delimited(spark, str(path), str(tmp_path / "out"), usecols=["c", "b", "a"])
    assert out.columns == ["b", "a", "c"]
    assert dict(out.dtypes) == {"b": "bigint", "a": "string", "c": "double"}
    rows = sorted(out.collect(), key=lambda r: str(r["b"]))
    assert [tuple(r) for r in rows] == [(1, "x ", 2.5), (3, None, -1.0), (None, "y\tz", None)]
    assert os.path.isdir(tmp_path / "out" / "sample.parquet")


def test_ingest_refuses_unknown_columns(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b\n1,2\n")
    with pytest.raises(KeyError):
        files.ingest_delimited(spark, str(path), str(tmp_path / "o"), usecols=["zz"])


def test_typed_scan_fails_on_bad_values(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("id,t\n1,2150-01-01 10:00:00\nnot-a-number,2150-01-02 10:00:00\n")
    df = files.typed_scan(spark, str(path), "id bigint, t timestamp_ntz")
    with pytest.raises(Exception):
        df.collect()


def test_parquet_roundtrip_refuses_its_own_input(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(3).write.parquet(src)
    with pytest.raises(ValueError):
        files.parquet_roundtrip(spark.read.parquet(src), src)


def test_operator_argument_errors(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "k int, s string, x double")
    with pytest.raises(KeyError):
        relational.select_features(df, ["k", "missing"])
    assert relational.select_features(df, ["x", "missing", "k"], ignore_missing=True).columns == ["x", "k"]
    with pytest.raises(KeyError):
        relational.cast_columns(df, {"missing": "int"})
    with pytest.raises(ValueError):
        relational.extract_measurement(df.withColumnRenamed("s", "result_name"), "a", "contains")
    with pytest.raises(ValueError):
        relational.combine_features(df, "k", "x", "divide")


def test_cast_columns_is_strict_and_truncates(spark):
    df = spark.createDataFrame([(2.7,), (-1.7,)], "x double")
    assert [r[0] for r in relational.cast_columns(df, {"x": "bigint"}).collect()] == [2, -1]
    bad = spark.createDataFrame([("12",), ("x1",)], "s string")
    with pytest.raises(Exception):
        relational.cast_columns(bad, {"s": "int"}).collect()
    dates = spark.createDataFrame([("2150-01-01 10:30:00",)], "s string")
    assert str(relational.cast_columns(dates, {"s": "datetime64[ns]"}).first()[0]) == "2150-01-01 10:30:00"


def test_profile_columns_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (None, 1.0, None)], "a int, b double, c string")
    rows = [tuple(r) for r in relational.profile_columns(df).collect()]
    assert rows == [("a", 1, "int", 1), ("b", 2, "double", 1), ("c", 3, "string", 1)]


def test_cohort_stream_keeps_its_state_across_restarts(spark, sf_small, tmp_path):
    from cohortkit.operators.relational import find_unique_ids
    from cohortkit.session import Tables
    from cohortkit.streaming import jobs as streams

    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    streams.append_cohort_stays(spark, streams._stream(spark, sf_small, "diagnoses_icd"), table, ckpt)
    got = streams.append_cohort_stays(spark, streams._stream(spark, sf_small, "diagnoses_icd"), table, ckpt)
    expect = find_unique_ids(Tables(spark, sf_small).diagnoses_icd, ["I50", "428"], "icd_code",
                             ["subject_id", "hadm_id"], 3)
    assert got.count() == expect.count() == got.distinct().count()


def test_command_line_lists_every_job():
    from cohortkit.__main__ import jobs

    names = jobs()
    for expected in ["build_cohort", "asof_nearest", "omop_export", "medication_count_stream", "readmission_rates"]:
        assert expected in names
