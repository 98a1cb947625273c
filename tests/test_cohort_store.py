"""Stored cohorts, merged tables, stored death models and mapping files, on small made-up rows
and on clinical tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import codes
from cohortkit.plans import codesets, cohort_jobs, experiments, omop_jobs
from cohortkit.plans.cohort_store import DELIVERED, CohortStore
from cohortkit.session import Tables, work_path
from cohortkit.sources import files
from cohortkit.sources.versions import VersionedTable
from helpers import assert_same, rows_of


def deliveries(tables: Tables, parts: int, salt: int) -> list[dict]:
    """The clinical rows dealt by their place, so copies of a row may lie apart."""
    place = F.monotonically_increasing_id() + F.lit(salt)
    dealt = {n: getattr(tables, n).withColumn("part", place % parts) for n in DELIVERED}
    return [{n: d.filter(F.col("part") == i).drop("part") for n, d in dealt.items()} for i in range(parts)]


@pytest.mark.parametrize("parts", [2, 3])
def test_stored_cohort_equals_a_full_build(spark, sf_small, parts):
    tables = Tables(spark, sf_small)
    store = CohortStore(spark, work_path(spark, "store"), tables.icd_crosswalk)
    assert store.cohort() is None
    for i, rows in enumerate(deliveries(tables, parts, parts)):
        assert store.apply(f"day-{i}", rows)
    assert not store.apply("day-0", rows)
    assert_same(store.cohort(), sf_small, cohort_jobs.HEART_FAILURE_COHORT_SQL)


def test_interrupted_delivery_counts_once(spark, sf_small, monkeypatch):
    tables = Tables(spark, sf_small)
    store = CohortStore(spark, work_path(spark, "store"), tables.icd_crosswalk)
    first, second = deliveries(tables, 2, 0)
    store.apply("first", first)
    before = rows_of(store.cohort().collect())
    with monkeypatch.context() as m:
        m.setattr(store.table, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.apply("second", second)
    assert rows_of(store.cohort().collect()) == before
    assert store.apply("second", second)
    assert_same(store.cohort(), sf_small, cohort_jobs.HEART_FAILURE_COHORT_SQL)
    with pytest.raises(ValueError, match="a delivery has"):
        store.apply("third", {"patients": tables.patients})


def test_versions_replace_each_other(spark):
    root = work_path(spark, "versions")
    table = VersionedTable(spark, root)
    assert table.read() is None and table.notes == {}
    for n in range(4):
        old = table.read()
        new = spark.range(n, n + 1)
        table.publish(new if old is None else old.unionByName(new), {"last": n})
    other = VersionedTable(spark, root)
    assert sorted(r[0] for r in other.read().collect()) == [0, 1, 2, 3]
    assert other.notes == {"last": 3}


def made_up_patients(spark, n: int = 400):
    """Invented rows whose outcome follows the first number and one category."""
    rows = [(i, float(i % 17), float(i * 7 % 5), "ab"[i % 2], int(i % 17 + 6 * (i % 2) + i * 13 % 7 > 14)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, x double, y double, kind string, label int")


def test_single_row_label_is_an_error(spark, sf_small, monkeypatch):
    rows = made_up_patients(spark, 40).select(F.col("id").alias("subject_id"), F.col("id").alias("hadm_id"), "x", "label")
    both = rows.withColumn("label", (F.col("subject_id") % 2).cast("int"))
    one, none = (rows.withColumn("label", (F.col("subject_id") == i).cast("int")) for i in (7, -1))
    results = []
    for table in (both, none):
        monkeypatch.setattr(experiments, "feature_matrix", lambda *_, t=table: t)
        results.append(experiments.experiment_binary(spark, sf_small).first()["ROCAUC"])
    assert 0 <= results[0] <= 1 and results[1] is None
    monkeypatch.setattr(experiments, "feature_matrix", lambda *_: one)
    with pytest.raises(ValueError):
        experiments.experiment_binary(spark, sf_small)


def test_mapping_file(spark, tmp_path):
    file = tmp_path / "race.csv"
    file.write_text('source_value,concept_id\nWHITE,1\n"A, B",2\nWHITE,3\nwhite,4\n"",5\n', encoding="utf-8")
    concept_map = codes.read_concept_map(spark, str(file))
    stays = spark.createDataFrame([("WHITE",), ("WHITE",), ("white",), ("WHITE ",), ("A, B",), ("",), (None,)], "race string")
    got = {r["source_value"]: (r["n_stays"], r["listed"], r["concept_id"])
           for r in codesets.concept_map_review(stays, {"race": ("race", concept_map)}).collect()}
    assert got == {"WHITE": (2, True, 1), "white": (1, True, 4), "WHITE ": (1, False, 0), "A, B": (1, True, 2), "": (1, True, 5),
                   None: (1, False, 0)}


def test_omop_paths(spark, sf_small):
    cohort = cohort_jobs.build_cohort(spark, sf_small)
    paths = omop_jobs.export_omop(cohort, work_path(spark, "omop"))
    assert {"person", "visit_occurrence", "measurement"} <= set(paths)
    assert spark.read.csv(paths["visit_occurrence"], header=True).count() == cohort.count()


def test_typed_scan_keeps_every_cell(spark):
    rows = [(1, "plain"), (2, ""), (3, None), (4, "two\nlines"), (5, 'a "quoted", one'), (6, " spaced ")]
    path = work_path(spark, "typed")
    files.write_csv(spark.createDataFrame(rows, "id long, note string").coalesce(1), path, nullValue="", emptyValue='""')
    assert sorted(tuple(r) for r in files.typed_scan(spark, path, "id long, note string").collect()) == rows
