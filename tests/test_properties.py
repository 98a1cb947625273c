"""Properties and brute-force checks of jobs whose results SQL cannot state directly."""

import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import neighbours
from cohortkit.plans import cohort_jobs, feature_jobs, file_jobs, omop_jobs, quality_jobs, steps
from cohortkit.session import Tables
from cohortkit.streaming import jobs as streams
from helpers import duck, rows_of, spark_rows


def _knn_truth(spark, data_dir):
    q = quality_jobs.knn_query_rows(Tables(spark, data_dir)).toPandas()
    r = pd.read_parquet(os.path.join(data_dir, "synthetic_visits.parquet"))[quality_jobs.KNN_FEATURES].to_numpy(float)
    qx = q[quality_jobs.KNN_FEATURES].to_numpy(float)
    d = np.sqrt(((qx[:, None, :] - r[None, :, :]) ** 2).sum(axis=2))
    d.sort(axis=1)
    return dict(zip(q["hadm_id"], zip(d[:, 0], d[:, 1])))


def test_knn_exact_equals_brute_force(spark, sf_small):
    truth = _knn_truth(spark, sf_small)
    got = {r["hadm_id"]: (r["d1"], r["d2"]) for r in quality_jobs.knn_distances(spark, sf_small).collect()}
    assert set(got) == set(truth)
    for k, (d1, d2) in got.items():
        assert d1 == pytest.approx(truth[k][0], rel=1e-9, abs=1e-9)
        assert d2 == pytest.approx(truth[k][1], rel=1e-9, abs=1e-9)


def test_knn_blocks_do_not_change_results(spark):
    rng = np.random.default_rng(1)
    q = pd.DataFrame({"id": range(300), "a": rng.normal(size=300), "b": rng.normal(size=300)})
    r = pd.DataFrame({"a": rng.normal(size=257), "b": rng.normal(size=257)})
    r = pd.concat([r, r.iloc[:5]])  # identical reference rows count separately
    qs, rs = spark.createDataFrame(q), spark.createDataFrame(r)
    small = {x["id"]: (x["d1"], x["d2"]) for x in neighbours.knn_distances(qs, rs, ["a", "b"], "id", 40).collect()}
    big = {x["id"]: (x["d1"], x["d2"]) for x in neighbours.knn_distances(qs, rs, ["a", "b"], "id", 10_000).collect()}
    assert small.keys() == big.keys()
    for k in small:
        assert small[k] == pytest.approx(big[k], rel=1e-12)


def test_knn_with_ties_in_many_cells(spark):
    """Made-up points on a coarse grid: most reference rows are equal to others, and many
    different ones are equally far away."""
    rng = np.random.default_rng(12)
    q, r = rng.integers(0, 12, (400, 3)) / 2.0, rng.integers(0, 9, (900, 3)).astype(float)
    r[:300] = r[0]
    r = np.vstack([r, [[50.0, 50.0, 50.0]]])
    q[:3] = 49.0  # nearest to a lone row
    dist = np.sort(np.sqrt(((q[:, None] - r[None]) ** 2).sum(axis=2)), axis=1)[:, :2]
    names = ["a", "b", "c"]
    qs = spark.createDataFrame(pd.DataFrame(q, columns=names).assign(id=range(len(q))))
    rs = spark.createDataFrame(pd.DataFrame(r, columns=names))
    found = {x["id"]: (x["d1"], x["d2"]) for x in neighbours.knn_distances(qs, rs, names, "id", 15).collect()}
    near = {x["id"]: (x["d1"], x["d2"]) for x in neighbours.knn_distances_approx(qs, rs, names, "id", 15).collect()}
    assert len(found) == len(near) == len(q)
    for i, (d1, d2) in enumerate(dist):
        assert found[i] == pytest.approx((d1, d2), rel=1e-12)
        assert near[i][0] == pytest.approx(d1, rel=1e-12) and near[i][1] >= d2 - 1e-12
    assert neighbours.knn_distances(qs, rs.limit(0), names, "id", 15).filter("d1 IS NULL AND d2 IS NULL").count() == len(q)


def test_few_cells_are_in_reach():
    rng = np.random.default_rng(13)
    refs, points = rng.random((20_000, 2)), rng.random((500, 2))
    tree = neighbours.CellTree.grow(refs[::10], 8)
    home = tree.cells(refs)
    cells, sizes = np.unique(home, return_counts=True)
    assert len(cells) == 256 and sizes.max() < 4 * sizes.mean()
    low, high = (np.array([edge(refs[home == c], axis=0) for c in cells]) for edge in (np.min, np.max))
    at = tree.cells(points)
    limit = np.array([np.sort(np.linalg.norm(refs[home == c] - p, axis=1))[1] for p, c in zip(points, at)])
    reached = neighbours.cells_in_reach(points, at, limit, cells, low, high)
    assert np.mean([len(x) for x in reached]) < 1.5


def test_far_query_rows_visit_few_cells(spark, monkeypatch):
    """Made-up rows: the reference rows nearest to the query rows are the few with a great value."""
    rng = np.random.default_rng(17)
    r = np.column_stack([rng.normal(60, 17, 6400), rng.normal(8, 3, 6400), rng.lognormal(0, 1, 6400)])
    q = np.column_stack([rng.normal(60, 17, 400), rng.normal(8, 3, 400), rng.uniform(50, 500, 400)])
    dist = np.sort(np.sqrt(((q[:, None] - r[None]) ** 2).sum(axis=2)), axis=1)[:, :2]
    visits = []
    materialize = neighbours.materialize

    def counted(df, name):
        table = materialize(df, name)
        if name == "visits":
            visits.append(table.count())
        return table

    monkeypatch.setattr(neighbours, "materialize", counted)
    names = ["a", "b", "c"]
    qs = spark.createDataFrame(pd.DataFrame(q, columns=names).assign(id=range(len(q))))
    rs = spark.createDataFrame(pd.DataFrame(r, columns=names))
    for search in (neighbours.knn_distances, neighbours.knn_distances_approx):
        found = {x["id"]: (x["d1"], x["d2"]) for x in search(qs, rs, names, "id", 100).collect()}
        assert len(found) == len(q)
        for i, (d1, d2) in enumerate(dist):
            assert found[i][0] == pytest.approx(d1, rel=1e-12)
            assert found[i][1] == pytest.approx(d2, rel=1e-12) or search is neighbours.knn_distances_approx and found[i][1] > d2
    assert len(visits) == 2 and max(visits) < 4 * len(q)


def _indicator_points(rng, n):
    """Made-up rows with two numbers and three categories, as standardised 0/1 features."""
    shares = [0.6, 0.2, 0.1, 0.05, 0.03, 0.01, 0.01]
    levels = np.hstack([np.eye(7)[rng.choice(7, n, p=shares)] for _ in range(3)])
    return np.hstack([rng.normal(size=(n, 2)), (levels - levels.mean(axis=0)) / levels.std(axis=0)])


def test_rare_categories_do_not_crowd_cells():
    points = _indicator_points(np.random.default_rng(14), 20_000)
    sizes = np.unique(neighbours.CellTree.grow(points, 6).cells(points), return_counts=True)[1]
    assert len(sizes) == 64 and sizes.max() < 4 * sizes.mean()


def test_near_query_rows_start_in_their_own_cell():
    points, rows = np.split(_indicator_points(np.random.default_rng(19), 20_500), [500])
    tree = neighbours.CellTree.grow(rows[::10], 4)
    home = tree.cells(rows)
    low, high = (np.array([edge(rows[home == c], axis=0) for c in range(16)]) for edge in (np.min, np.max))
    cell, limit = neighbours.Landmarks(rows[::1000], tree, low, high).start(points)
    assert np.mean(cell == tree.cells(points)) > 0.9
    assert limit[0] == pytest.approx(np.sort(np.linalg.norm(rows[::1000] - points[0], axis=1))[1], rel=1e-12)


@pytest.mark.parametrize("make", [_indicator_points, lambda rng, n: rng.exponential(size=(n, 3)) * [20, 3, 2]])
def test_near_rows_are_found_with_few_comparisons(make, monkeypatch):
    rng = np.random.default_rng(15)
    points, rows = np.split(make(rng, 21_000), [1000])
    rows[:100] = points[:100]
    compared = []
    compare = neighbours.NearRows._compare

    def counted(self, points, at, cell, best):
        compared.append(len(at) * len(self.groups[cell][0]))
        compare(self, points, at, cell, best)

    monkeypatch.setattr(neighbours.NearRows, "_compare", counted)
    repeated = np.arange(len(rows)) < 50
    found = neighbours.NearRows(rows, repeated).two_nearest(points, np.full(len(points), np.inf))
    assert sum(compared) < 0.05 * len(points) * len(rows)
    for i, p in enumerate(points[:200]):
        dist = np.sqrt(((np.vstack([rows, rows[repeated]]) - p) ** 2).sum(axis=1))
        assert found[i] == pytest.approx(np.sort(dist)[:2], rel=1e-12)


def test_near_rows_need_little_memory():
    rng = np.random.default_rng(16)
    points, rows = rng.normal(size=(5000, 3)), rng.normal(size=(20_000, 3))
    tracemalloc.start()
    neighbours.NearRows(rows, np.zeros(len(rows), bool)).two_nearest(points, np.full(len(points), np.inf))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_finding_cells_in_reach_needs_little_memory():
    rng = np.random.default_rng(18)
    points, low = rng.random((2000, 3)), rng.random((neighbours.MOST_CELLS, 3))
    tracemalloc.start()
    reached = neighbours.cells_in_reach(points, np.full(2000, -1), np.full(2000, 0.05), np.arange(len(low)), low, low + 0.05)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(reached) == 2000 and peak < 60e6


def test_knn_approx_bounds(spark, sf_small):
    truth = _knn_truth(spark, sf_small)
    got = {r["hadm_id"]: (r["d1"], r["d2"]) for r in quality_jobs.knn_distances_approx(spark, sf_small).collect()}
    assert set(got) == set(truth)
    exact = 0
    for k, (d1, d2) in got.items():
        assert d1 <= d2
        assert d1 >= truth[k][0] - 1e-9 and d2 >= truth[k][1] - 1e-9
        exact += abs(d1 - truth[k][0]) <= 1e-9 * max(1.0, truth[k][0])
    assert exact >= 0.9 * len(got)


def test_knn_approx_with_many_blocks(spark):
    rng = np.random.default_rng(2)
    q = pd.DataFrame({"id": range(500), "a": rng.normal(size=500), "b": rng.normal(size=500) * 0.1})
    r = pd.DataFrame({"a": rng.normal(size=2000), "b": rng.normal(size=2000) * 0.1})
    qs, rs = spark.createDataFrame(q), spark.createDataFrame(r)
    approx = {x["id"]: x["d1"] for x in neighbours.knn_distances_approx(qs, rs, ["a", "b"], "id", 200).collect()}
    exact = {x["id"]: x["d1"] for x in neighbours.knn_distances(qs, rs, ["a", "b"], "id").collect()}
    hits = sum(abs(approx[k] - exact[k]) <= 1e-12 for k in exact)
    assert all(approx[k] >= exact[k] - 1e-12 for k in exact) and hits >= 0.9 * len(exact)


def test_percentiles_approx_rank_bound(spark, sf_small):
    hours = duck(sf_small, "SELECT epoch_us(dischtime - admittime) / 3600e6 AS h FROM admissions "
                           "WHERE dischtime IS NOT NULL")["h"].sort_values().to_numpy()
    n = len(hours)
    for r in quality_jobs.percentiles_approx(spark, sf_small).collect():
        p = r["percentile"] / 100
        ranks = [i + 1 for i, v in enumerate(hours) if v == r["value"]]
        assert ranks, "the value must be an input value"
        lo, hi = n * (p - 0.001), n * (p + 0.001)
        assert any(math.floor(lo) <= k <= math.ceil(hi) for k in ranks) or (min(ranks) <= hi and max(ranks) >= lo)


def test_split_sizes_and_stability(spark, sf_small):
    a = feature_jobs.split_random(spark, sf_small).collect()
    n = len(a)
    assert sum(r["split"] == "train" for r in a) == math.floor(0.7 * n)
    s = feature_jobs.split_stratified(spark, sf_small)
    total = s.count()
    assert s.filter(F.col("split") == "train").count() == math.floor(0.7 * total)


def test_one_hot_rows_sum_to_one(spark, sf_small):
    out = feature_jobs.one_hot(spark, sf_small)
    groups = {"marital_status": [c for c in out.columns if c.startswith("marital_status_")],
              "insurance": [c for c in out.columns if c.startswith("insurance_")]}
    pdf = pd.DataFrame([tuple(r) for r in out.collect()], columns=out.columns)
    for cols in groups.values():
        assert (pdf[cols].sum(axis=1) == 1.0).all()
    assert groups["marital_status"] == sorted(groups["marital_status"], key=lambda c: (c.endswith("_nan"), c))


def test_mixed_correlation_is_symmetric(spark, sf_small):
    rows = {(r["column_a"], r["column_b"]): r["value"] for r in quality_jobs.mixed_correlation(spark, sf_small).collect()}
    for (a, b), v in rows.items():
        w = rows[(b, a)]
        assert (v is None and w is None) or v == pytest.approx(w)
        assert v is None or -1 - 1e-9 <= v <= 1 + 1e-9


def test_parquet_and_csv_round_trips_are_exact(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert spark_rows(file_jobs.parquet_roundtrip(spark, data_dir))[1] == rows_of(
        duck(data_dir, "SELECT * FROM omr").itertuples(index=False, name=None))
    back = file_jobs.csv_roundtrip(spark, data_dir)
    assert spark_rows(back)[1] == rows_of(duck(data_dir, "SELECT * FROM admissions").itertuples(index=False, name=None))


def test_export_tables_skips_empty(spark, sf_small):
    got = {r["table_name"]: r["row_count"] for r in file_jobs.export_tables(spark, sf_small).collect()}
    expect = duck(sf_small, "SELECT count(*) FILTER (WHERE starts_with(result_name, 'BMI')) AS b, "
                            "count(*) FILTER (WHERE starts_with(result_name, 'Blood Pressure')) AS p FROM omr")
    assert got == {"bmi": int(expect["b"][0]), "pressure": int(expect["p"][0])}


def test_ingest_clinical_tables_counts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r["table_name"]: r["row_count"] for r in file_jobs.ingest_clinical_tables(spark, data_dir).collect()}
    for name, n in got.items():
        assert n == int(duck(data_dir, f"SELECT count(*) AS n FROM {name}")["n"][0])


def test_medication_stream_equals_batch_and_survives_restart(spark, sf_small, tmp_path):
    presc = Tables(spark, sf_small).prescriptions
    expect = {r["hadm_id"]: r["n"] for r in presc.filter("hadm_id IS NOT NULL").groupBy("hadm_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    src = streams._stream(spark, sf_small, "prescriptions")
    first = {r["hadm_id"]: r["n_medications"] for r in streams.medication_counts_stream(spark, src, out, ckpt).collect()}
    again = {r["hadm_id"]: r["n_medications"] for r in
             streams.medication_counts_stream(spark, streams._stream(spark, sf_small, "prescriptions"), out, ckpt).collect()}
    assert first == expect and again == expect


def test_vitals_stream_equals_batch(spark, sf_small):
    got = spark_rows(streams.vitals_stream(spark, sf_small))[1]
    assert got == spark_rows(steps.parse_vitals(spark, sf_small))[1]


def test_cohort_is_one_row_per_adult_stay(spark, sf_small):
    cohort = cohort_jobs.build_cohort(spark, sf_small)
    assert cohort.count() == cohort.select("subject_id", "hadm_id").distinct().count()
    assert cohort.filter(F.col("age") < 18).count() == 0


def test_omop_tables_follow_the_cohort(spark, sf_small):
    cohort = cohort_jobs.build_cohort(spark, sf_small)
    counts = {r["table_name"]: (r["row_count"], r["written"]) for r in omop_jobs.omop_export(spark, sf_small).collect()}
    assert counts["person"][0] == cohort.select("subject_id").distinct().count()
    assert counts["visit_occurrence"][0] == cohort.count()
    cells = cohort.select(sum(F.col(c).isNotNull().cast("int") for c in ["bmi", "bp_systolic", "bp_diastolic"])
                          .alias("n")).agg(F.sum("n")).first()[0] or 0
    assert counts["measurement"][0] == cells
    assert all(written == (n > 0) for n, written in counts.values())


def test_surrogate_ids_depend_only_on_the_key(spark, sf_small):
    ids = steps.surrogate_id(spark, sf_small)
    key = ["subject_id", "chartdate", "result_name", "seq_num"]
    per_key = ids.groupBy(*key).agg(F.count_distinct("row_id").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    assert ids.select("row_id").distinct().count() == ids.select(*key).distinct().count()
    assert ids.filter("row_id < 0").count() == 0


def test_surrogate_ids_stay_apart_when_digests_start_alike(spark):
    """Ids of 8 bits for 600 keys, so nearly every id is shared at first."""
    from cohortkit.operators.omop import with_surrogate_id

    rows = spark.range(1200).select((F.col("id") % 600).alias("a"), F.when(F.col("id") % 3 > 0, "x").alias("b"))
    ids = {}
    for parts in (1, 7):
        for r in with_surrogate_id(rows.repartition(parts), ["a", "b"], "row", bits=8).collect():
            assert ids.setdefault((r["a"], r["b"]), r["row"]) == r["row"] >= 0
    assert len(set(ids.values())) == len(ids) == 600
    assert with_surrogate_id(rows.limit(0), ["a", "b"], "row").count() == 0


def test_knn_approx_splits_crowded_query_blocks(spark):
    # Made-up rows: most queries share one value, so they crowd into one block.
    rng = np.random.default_rng(4)
    q = pd.DataFrame({"id": range(1000), "a": np.where(np.arange(1000) < 800, 0.5, rng.normal(size=1000)),
                      "b": rng.normal(size=1000) * 0.01})
    r = pd.DataFrame({"a": rng.normal(size=600), "b": rng.normal(size=600) * 0.01})
    qs, rs = spark.createDataFrame(q), spark.createDataFrame(r)
    approx = {x["id"]: (x["d1"], x["d2"]) for x in neighbours.knn_distances_approx(qs, rs, ["a", "b"], "id", 100).collect()}
    exact = {x["id"]: (x["d1"], x["d2"]) for x in neighbours.knn_distances(qs, rs, ["a", "b"], "id").collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[k][0] >= exact[k][0] - 1e-12 and approx[k][0] <= approx[k][1] for k in exact)
    assert sum(abs(approx[k][0] - exact[k][0]) <= 1e-12 for k in exact) >= 0.9 * len(exact)


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 7])
def test_grouped_average_ranks_match_pandas(spark, rows_per_bucket):
    from cohortkit.operators.ranking import grouped_average_ranks

    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, size=300), "v": rng.integers(0, 40, size=300).astype(float)})
    got = grouped_average_ranks(spark.createDataFrame(pdf), "g", "v", rows_per_bucket=rows_per_bucket).toPandas()
    pdf["rank"] = pdf.groupby("g")["v"].rank(method="average")
    expect = pdf.drop_duplicates(["g", "v"]).set_index(["g", "v"])["rank"]
    got = got.set_index(["g", "v"])["rank"]
    assert len(got) == len(expect)
    for key, value in expect.items():
        assert got[key] == pytest.approx(value)


def test_ingest_clinical_tables_null_cells(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r["table_name"]: r["null_cells"] for r in file_jobs.ingest_clinical_tables(spark, data_dir).collect()}
    tokens = "('', '#N/A', '#N/A N/A', '#NA', '-NaN', '-nan', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
    for name in got:
        types = duck(data_dir, f"DESCRIBE SELECT * FROM {name}")
        terms = []
        for c, t in zip(types["column_name"], types["column_type"]):
            if t == "VARCHAR":
                terms.append(f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {tokens})")
            elif t in ("DOUBLE", "FLOAT"):
                terms.append(f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))")
            else:
                terms.append(f"count(*) FILTER (WHERE {c} IS NULL)")
        expect = int(duck(data_dir, f"SELECT {' + '.join(terms)} AS n FROM {name}")["n"][0])
        assert got[name] == expect, name


def test_fidelity_gap_compares_the_two_matrices(spark, sf_small):
    gap = {(r["column_a"], r["column_b"]): r for r in quality_jobs.synthetic_fidelity_gap(spark, sf_small).collect()}
    synth = {(r["column_a"], r["column_b"]): r["value"] for r in quality_jobs.mixed_correlation(spark, sf_small).collect()}
    assert gap.keys() == synth.keys()
    for key, r in gap.items():
        s = synth[key]
        assert (r["synthetic_value"] is None and s is None) or r["synthetic_value"] == pytest.approx(s)
        if r["real_value"] is None or r["synthetic_value"] is None:
            assert r["abs_diff"] is None
        else:
            assert r["abs_diff"] == pytest.approx(abs(r["real_value"] - r["synthetic_value"]))


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_result_does_not_depend_on_bucket_width(spark, direction):
    from cohortkit.operators.asof import asof_join

    # Made-up rows: a few keys, times spread over years, ties on days and a NULL time.
    rng = np.random.default_rng(11)
    base = pd.Timestamp("2150-01-01")
    left = pd.DataFrame({"k": rng.integers(0, 4, 120), "t": [base + pd.Timedelta(hours=int(h)) for h in
                                                               rng.integers(0, 24 * 900, 120)]})
    right = pd.DataFrame({"k": rng.integers(0, 4, 300), "rt": [base + pd.Timedelta(days=int(d)) for d in
                                                                rng.integers(-100, 1000, 300)],
                          "seq": rng.integers(0, 3, 300), "v": range(300)})
    ls = spark.createDataFrame(left).selectExpr("k", "cast(t as timestamp_ntz) t")
    ls = ls.unionByName(spark.createDataFrame([(1, None)], "k long, t timestamp_ntz"))
    rs = spark.createDataFrame(right).selectExpr("k", "cast(rt as timestamp_ntz) rt", "seq", "v")
    results = []
    for width, per_bucket in [(1, None), (30, None), (3650, None), (30, 5)]:
        out = asof_join(ls, rs, "t", "rt", by=["k"], direction=direction, prefer=[("seq", "desc"), ("v", "desc")],
                        bucket_days=width, rows_per_bucket=per_bucket)
        results.append(sorted((tuple(r) for r in out.select("k", "t", "v").collect()), key=str))
    assert all(r == results[0] for r in results[1:])
    assert len(results[0]) == 121


def test_step_chain_resumes_from_written_steps(spark, sf_small, tmp_path):
    from cohortkit.plans.experiments import run_step_chain

    run_dir = str(tmp_path / "steps")
    first = run_step_chain(spark, sf_small, run_dir).collect()
    attempts = sorted(str(p) for p in (tmp_path / "steps").glob("*/attempt-*"))
    again = run_step_chain(spark, sf_small, run_dir).collect()
    assert sorted(str(p) for p in (tmp_path / "steps").glob("*/attempt-*")) == attempts
    assert first == again and len(first) == 1


def test_omop_measurement_ids_and_values(spark, sf_small):
    m = omop_jobs.omop_measurement(spark, sf_small)
    rows = m.select("measurement_id", "visit_occurrence_id", "measurement_concept_id", "value_as_number",
                    "value_source_value", "unit_source_value").collect()
    assert len({r["measurement_id"] for r in rows}) == len(rows)
    assert len({(r["visit_occurrence_id"], r["measurement_concept_id"]) for r in rows}) == len(rows)
    assert all(float(r["value_source_value"]) == r["value_as_number"] for r in rows)
    units = {3038553: "kg/m2", 3004249: "mmHg", 3012888: "mmHg"}
    assert all(units[r["measurement_concept_id"]] == r["unit_source_value"] for r in rows)
