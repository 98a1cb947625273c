"""Small hand-made inputs with known answers, including awkward rows. Every row here
is made up for the tests (codes, dates and measurements included)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.columns import day_ordinal
from cohortkit.operators import association, cohort, codes, encoding, metrics, relational, sampling, temporal
from cohortkit.operators.asof import asof_join
from cohortkit.session import work_path
from cohortkit.sources import files


def ts(day, hour=0):
    return dt.datetime(2150, 1, 1) + dt.timedelta(days=day, hours=hour)


def test_find_unique_ids_cuts_codes_not_the_list(spark):
    df = spark.createDataFrame([(1, "I509"), (1, "I501"), (2, "4280"), (3, "I25"), (None, "I50")],
                               "subject_id long, icd_code string")
    out = relational.find_unique_ids(df, ["I50", "428"], "icd_code", ["subject_id"], match_on_first=3)
    assert sorted(r[0] for r in out.collect()) == [1, 2]


def test_to_numeric_is_lenient(spark):
    df = spark.createDataFrame([("1.5",), ("1e3",), ("None",), ("",), ("1d",), (None,), (" 7 ",), ("nan",)], "v string")
    got = [r[0] for r in relational.to_numeric(df, ["v"]).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, 7.0, None]


def test_expand_feature_pads_and_keeps_text(spark):
    df = spark.createDataFrame([(1, "120/80"), (2, "90"), (3, None), (4, " 118/")], "k int, bp string")
    out = relational.expand_feature(df, "bp", "/")
    assert out.columns == ["k", "bp_0", "bp_1"]
    assert [tuple(r)[1:] for r in out.orderBy("k").collect()] == [("120", "80"), ("90", None), (None, None),
                                                                   (" 118", "")]


def test_day_ordinal(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1),), (dt.datetime(1969, 12, 31, 12),),
                                (dt.datetime(2180, 5, 6, 18),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(day_ordinal(F.col("t"))).collect()]
    assert got == [719163.0, 719162.5, 795990.75, None]
    assert 795990 == dt.date(2180, 5, 6).toordinal()


def test_length_of_stay_rounds_half_up(spark):
    base = dt.datetime(2150, 1, 1)
    df = spark.createDataFrame([(base, base + dt.timedelta(hours=2.5)), (base, base + dt.timedelta(hours=2.4)),
                                (base, base - dt.timedelta(hours=1.7)), (base, None)],
                               "admittime timestamp_ntz, dischtime timestamp_ntz")
    got = [r["los_hours"] for r in temporal.length_of_stay(df, rounded=True).collect()]
    assert got == [3, 2, -1, None]


def test_derive_demographics(spark):
    df = spark.createDataFrame([(1, 2150, 60, "2008 - 2010"), (2, 2150, 60, None)],
                               "subject_id long, anchor_year int, anchor_age int, anchor_year_group string")
    rows = cohort.derive_demographics(df).orderBy("subject_id").collect()
    assert (rows[0]["yob"], rows[0]["min_valid_year"], rows[0]["age"]) == (2090, 2159, 60)
    assert rows[1]["min_valid_year"] is None


def test_merge_matches_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k long, v string")
    right = spark.createDataFrame([(1, "c"), (None, "d")], "k long, v string")
    out = relational.merge(left, right, "k", "inner")
    assert out.columns == ["k", "v_x", "v_y"]
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([(1, "a", "c"), (None, "b", "d")], key=str)


@pytest.mark.parametrize("same_day", [False, True])
def test_asof_directions(spark, same_day):
    left = spark.createDataFrame([(1, ts(10))], "k long, t timestamp_ntz")
    if same_day:
        right = spark.createDataFrame([(1, ts(10), 1, "a"), (1, ts(10), 2, "b")], "k long, rt timestamp_ntz, seq int, v string")
        expect = {"backward": "b", "forward": "a", "nearest": "b"}
    else:
        right = spark.createDataFrame([(1, ts(8), 1, "a"), (1, ts(12), 1, "b")], "k long, rt timestamp_ntz, seq int, v string")
        expect = {"backward": "a", "forward": "b", "nearest": "a"}
    for direction, value in expect.items():
        out = asof_join(left, right, "t", "rt", by=["k"], direction=direction,
                        prefer=[("seq", "desc")], prefer_forward=[("seq", "asc")])
        assert [r["v"] for r in out.collect()] == [value], direction


def test_asof_keeps_every_left_row_across_buckets(spark):
    # Right rows far before and after the left rows force matches from other time buckets.
    left = spark.createDataFrame([(1, ts(100)), (1, ts(400)), (2, ts(5)), (3, None), (None, ts(1))],
                                 "k long, t timestamp_ntz")
    right = spark.createDataFrame([(1, ts(0), "a"), (1, ts(300), "b"), (1, ts(900), "c"), (2, ts(50), "d")],
                                  "k long, rt timestamp_ntz, v string")
    back = {(r["k"], r["t"]): r["v"] for r in asof_join(left, right, "t", "rt", by=["k"], direction="backward",
                                                          bucket_days=7).collect()}
    fwd = {(r["k"], r["t"]): r["v"] for r in asof_join(left, right, "t", "rt", by=["k"], direction="forward",
                                                         bucket_days=7).collect()}
    assert len(back) == 5 and len(fwd) == 5
    assert back[(1, ts(100))] == "a" and back[(1, ts(400))] == "b" and back[(2, ts(5))] is None
    assert fwd[(1, ts(100))] == "b" and fwd[(1, ts(400))] == "c" and fwd[(2, ts(5))] == "d"
    assert back[(3, None)] is None and fwd[(None, ts(1))] is None


def test_standardize_codes_first_match(spark):
    xw = spark.createDataFrame([(1, "428", "I509"), (2, "428", "I110")], "line_no int, diagnosis_code string, icd10cm string")
    diag = spark.createDataFrame([("4280", 9), ("9999", 9), ("I251", 10)], "icd_code string, icd_version int")
    got = [(r["icd_code"], r["root"]) for r in codes.standardize_codes(diag, xw).collect()]
    assert sorted(got) == [("4280", "I50"), ("9999", None), ("I251", "I25")]


def test_count_by_counts_first_non_key_column(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, None), (None, "a")], "k long, v string")
    assert sorted(tuple(r) for r in relational.count_by(df, "k", "n").collect()) == [(1, 1), (2, 0)]


@pytest.mark.parametrize("stays,first,labels", [
    ([(0, 2)], "control", ["control"]),
    ([(0, 2), (16, 17)], "case", ["case", "last"]),
    ([(0, 2), (17, 18)], "control", ["control", "last"]),
    ([(0, 2), (2, 3)], "control", ["control", "last"]),
    ([(0, 5), (3, 4), (10, 11)], "case", ["case", "redundant", "last"]),
])
def test_readmission_partition(spark, stays, first, labels):
    rows = [(1, i, ts(a), ts(b)) for i, (a, b) in enumerate(stays)]
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    out = temporal.readmission_partition(df, 14).orderBy("hadm_id").collect()
    assert [r["partition"] for r in out] == labels


def test_stratified_quota_and_exact_sizes(spark):
    df = spark.range(100).select(F.col("id").alias("key"), (F.col("id") >= 70).cast("int").alias("y"))
    out = sampling.split_stratified(df, ["key"], "y", 0.7, seed=0)
    counts = {r["y"]: r["count"] for r in out.filter(F.col("split") == "train").groupBy("y").count().collect()}
    assert counts == {0: 49, 1: 21}


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    a = {r["key"] for r in sampling.split_random(df, ["key"], 0.7, seed=3).filter("split = 'train'").collect()}
    b = {r["key"] for r in sampling.split_random(df.repartition(7), ["key"], 0.7, seed=3).filter("split = 'train'").collect()}
    c = {r["key"] for r in sampling.split_random(df, ["key"], 0.7, seed=4).filter("split = 'train'").collect()}
    assert a == b and len(a) == 700 and a != c


def test_balance_classes_is_exact_and_refuses_too_few(spark):
    df = spark.range(50).select(F.col("id").alias("key"), (F.col("id") < 10).cast("int").alias("y"))
    out = sampling.balance_classes(df, ["key"], "y", seed=42)
    assert {r["y"]: r["count"] for r in out.groupBy("y").count().collect()} == {1: 10, 0: 10}
    with pytest.raises(ValueError):
        sampling.balance_classes(df.withColumn("y", 1 - F.col("y")), ["key"], "y", seed=42)


def test_one_hot_names_and_missing_category(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "k int, c string")
    out = encoding.one_hot(df, ["c"])
    assert out.columns == ["k", "c_a", "c_b", "c_nan"]
    assert all(sum(r[1:]) == 1.0 for r in out.collect())


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0), (float("nan"), 5.0)], "a double, b double")
    rows = encoding.standardize(df, ["a", "b"]).collect()
    assert [r["a"] for r in rows] == [-1.0, 1.0, None, None]
    assert [r["b"] for r in rows] == [0.0, 0.0, 0.0, 0.0]


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()[0] == pytest.approx(0.875)
    curve = metrics.roc_curve(df, "y", "s")
    assert curve.first()["auc"] == pytest.approx(0.875)


def test_spearman_average_ranks(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (2.0, 3.0), (4.0, 4.0)], "a double, b double")
    assert association.spearman(df, "a", "b") == pytest.approx(0.948683, abs=1e-6)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "a double, b double")
    assert association.spearman(const, "a", "b") is None


def test_cramers_v_cases(spark):
    df = spark.createDataFrame([("a", "x", "x", "k"), ("a", "x", "y", "k"), ("b", "y", "x", "k"), ("b", "y", "y", "k")],
                               "a string, b string, c string, d string")
    assert association.cramers_v(df, "a", "b") == pytest.approx(1.0)
    assert association.cramers_v(df, "a", "c") == pytest.approx(0.0)
    assert association.cramers_v(df, "a", "d") is None


def test_correlation_ratio_cases(spark):
    df = spark.createDataFrame([("a", 1.0, 3.0), ("a", 2.0, 3.0), ("b", 3.0, 3.0), ("b", 4.0, 3.0)],
                               "g string, x double, c double")
    assert association.correlation_ratio(df, "g", "x") == pytest.approx(0.8)
    assert association.correlation_ratio(df, "g", "c") == 0.0


def test_domain_constraint_null_is_violation(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,), (-1.0,)], "x double")
    assert association.domain_constraint(df, "x > 0").first()[0] == pytest.approx(0.5)
    nan = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    assert association.domain_constraint(nan, "x > 0").first()[0] == pytest.approx(0.5)


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "v double")
    got = {r["percentile"]: r["value"] for r in metrics.exact_percentiles(df, "v", [0, 25, 50, 90, 100]).collect()}
    assert got == {0.0: 1.0, 25.0: 2.0, 50.0: 3.0, 90.0: pytest.approx(7.6), 100.0: 10.0}


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "y int, p int")
    rows = {r["row_label"]: r for r in metrics.classification_report(df, "y", "p").collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0 and rows["1"]["support"] == 1
    assert rows["accuracy"]["f1"] == pytest.approx(2 / 3) and rows["macro avg"]["support"] == 3


def test_mortality_label_rules(spark):
    df = spark.createDataFrame([(1, None), (0, dt.date(2150, 1, 1)), (1, dt.date(2150, 1, 1)), (2, dt.date(2150, 1, 1))],
                               "hospital_expire_flag int, dod date")
    rows = cohort.mortality_label(df).collect()
    assert [(r["label"], r["label_old"]) for r in rows] == [(1, 0), (0, 0), (1, 1), (0, None)]


def test_nndr_fixture(spark):
    from cohortkit.plans.quality_jobs import nndr_scores

    # One numeric and one constant discrete column; values are made up for the test.
    train = spark.createDataFrame([(1, 1.0, "k"), (2, 4.0, "k")], "id long, x double, d string")
    hold = spark.createDataFrame([(3, 2.0, "k"), (4, 5.0, "k")], "id long, x double, d string")
    synth = spark.createDataFrame([(10, 0.0, "k"), (11, 10.0, "k")], "__sid long, x double, d string")
    got = {r["metric"]: r["percentile_50"] for r in nndr_scores(train, hold, synth, "id", ["d"], [50]).collect()}
    assert got["NNDR train"] == pytest.approx(0.388889, abs=1e-6)
    assert got["NNDR holdout"] == pytest.approx(0.625, abs=1e-6)
    assert got["NNDR ratio"] == pytest.approx(0.622222, abs=1e-6)


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_without_a_key_cuts_time_at_quantiles(spark, direction):
    """Made-up times: most rows fall in one day, and some are missing."""
    import pandas as pd

    from cohortkit.operators.asof import _time_ranges

    r = random.Random(3)
    start = dt.datetime(2150, 1, 1)
    when = lambda: start + dt.timedelta(seconds=r.randrange(86_400) if r.random() < 0.9 else r.randrange(10**8))
    left, right = [(i, when()) for i in range(300)], sorted((when(), i) for i in range(400))
    ls = spark.createDataFrame([*left, (999, None)], "id int, t timestamp_ntz")
    rs = spark.createDataFrame([*right, (None, 999)], "rt timestamp_ntz, v int")
    found = {x["id"]: x["v"] for x in asof_join(ls, rs, "t", "rt", direction=direction, prefer=["v"], rows_per_bucket=20).collect()}
    expected = pd.merge_asof(pd.DataFrame(sorted(left, key=lambda x: x[1]), columns=["id", "t"]),
                             pd.DataFrame(right, columns=["rt", "v"]).drop_duplicates("rt"), left_on="t", right_on="rt", direction=direction)
    truth = {i: None if pd.isna(v) else int(v) for i, v in zip(expected["id"], expected["v"])}
    assert found == truth | {999: None}
    sizes = [x["count"] for x in _time_ranges(rs.withColumnRenamed("rt", "__t"), 20).groupBy("__b").count().collect()]
    assert len(sizes) > 15 and max(sizes) <= 60


def test_asof_hot_key_gets_narrow_buckets(spark):
    # Key 1 is hot: it holds more right rows than one bucket may, so its buckets narrow.
    left = spark.createDataFrame([(1, ts(d, 12)) for d in range(0, 60, 7)] + [(2, ts(30))], "k long, t timestamp_ntz")
    right = spark.createDataFrame([(1, ts(d), d) for d in range(0, 60, 2)] + [(2, ts(1), 99)], "k long, rt timestamp_ntz, v int")
    plain = asof_join(left, right, "t", "rt", by=["k"], direction="backward", rows_per_bucket=None)
    split = asof_join(left, right, "t", "rt", by=["k"], direction="backward", rows_per_bucket=5)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
    assert {r["t"].day: r["v"] for r in split.filter("k = 1").collect()}[ts(56, 12).day] == 56


def test_indicators_that_differ_in_case_can_be_written(spark):
    df = spark.createDataFrame([(1, "URGENT"), (2, "Urgent"), (3, None)], "id int, kind string")
    path = work_path(spark, "indicators")
    encoding.one_hot(df, ["kind"]).write.parquet(path)
    rows = spark.read.parquet(path).orderBy("id").collect()
    assert [r.asDict() for r in rows] == [
        {"id": i + 1, "kind_URGENT": float(i == 0), "kind_Urgent": float(i == 1), "kind_nan": float(i == 2)} for i in range(3)]


def test_stratified_split_keeps_rows_without_a_label(spark):
    df = spark.range(100).select(F.col("id").alias("key"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("y"))
    assert sampling.split_stratified(df, ["key"], "y", 0.7, seed=5).count() == 100


def test_roc_curve_without_a_class_has_no_area(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.7)], "y int, s double")
    assert {r["auc"] for r in metrics.roc_curve(df, "y", "s").collect()} == {None}


def test_csv_keeps_text_exactly(spark):
    texts = [None, "", " ", '"', "a,b", 'say "so"', " padded ", "two\nlines", "é\t中"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, value string")
    back = files.csv_roundtrip(df, work_path(spark, "exact")).orderBy("id").collect()
    assert [r["value"] for r in back] == texts


def test_stratified_split_and_balance_ignore_partitioning(spark):
    df = spark.range(500).select(F.col("id").alias("key"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    a = sampling.split_stratified(df, ["key"], "y", 0.7, seed=5).collect()
    b = sampling.split_stratified(df.repartition(11), ["key"], "y", 0.7, seed=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = sampling.balance_classes(df, ["key"], "y", seed=1).collect()
    d = sampling.balance_classes(df.repartition(3, "y"), ["key"], "y", seed=1).collect()
    assert sorted(map(tuple, c)) == sorted(map(tuple, d))


def test_hash_rank_with_many_buckets_is_a_permutation(spark):
    from cohortkit.operators.ranking import hash_rank

    df = spark.range(500).select(F.col("id").alias("key"), (F.col("id") % 3).alias("g"))
    one = hash_rank(df, ["key"], seed=2, by="g", rows_per_bucket=1_000_000).collect()
    many = hash_rank(df, ["key"], seed=2, by="g", rows_per_bucket=10).collect()
    for rows in (one, many):
        for g in range(3):
            ranks = sorted(r["__rank"] for r in rows if r["g"] == g)
            assert ranks == list(range(1, len(ranks) + 1))


def test_running_totals_with_many_buckets(spark):
    from cohortkit.operators.ranking import running_totals

    df = spark.range(200).select((F.col("id") * 1.5).alias("v"), (F.col("id") % 5).cast("double").alias("w"))
    out, totals = running_totals(df, "v", ["w"], rows_per_bucket=7, with_totals=True)
    got = sorted((r["v"], r["cum_w"]) for r in out.collect())
    expect, acc = [], 0.0
    for i in range(200):
        acc += i % 5
        expect.append((i * 1.5, acc))
    assert got == expect and totals[0] == acc


def test_merge_modes_keep_unmatched_rows(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "k long, w string")

    def rows(how):
        return sorted((tuple(r) for r in relational.merge(left, right, "k", how).collect()), key=str)

    assert rows("left") == sorted([(1, "a", "x"), (2, "b", None), (None, "n", None)], key=str)
    assert rows("right") == sorted([(1, "a", "x"), (3, None, "y")], key=str)
    assert rows("outer") == sorted([(1, "a", "x"), (2, "b", None), (3, None, "y"), (None, "n", None)], key=str)
    with pytest.raises(ValueError):
        relational.merge(left, right, "k", "cross")
