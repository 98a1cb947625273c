"""A stored disease cohort that new deliveries of clinical rows bring up to date.

The store keeps the delivered rows, the cohort built from them, and which deliveries it
covers. A delivery can change a stay in many ways: a late diagnosis may add it or raise its
count, a late patient or admission row may complete it, a prescription counts, and a
measurement may be nearer to admission than the one known. So the stays that share a patient
or a stay id with any delivered row are built anew from all rows received, by the same plan
as a whole cohort, and take the place of their old rows. All other stays are copied.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.columns import col
from cohortkit.plans import cohorts
from cohortkit.session import materialize
from cohortkit.sources.versions import VersionedTable

DELIVERED = ("patients", "admissions", "diagnoses_icd", "omr", "prescriptions")


class CohortStore:
    """The cohort of ``icd_code`` stored under ``root``, a folder that all tasks share."""

    def __init__(self, spark: SparkSession, root: str, crosswalk: DataFrame, icd_code: str = "I50"):
        self.spark, self.root, self.crosswalk, self.icd_code = spark, root.rstrip("/"), crosswalk, icd_code
        self.table = VersionedTable(spark, f"{self.root}/cohort")

    def cohort(self) -> DataFrame | None:
        """The stored cohort, or None before the first delivery."""
        return self.table.read()

    def apply(self, delivery: str, tables: dict[str, DataFrame]) -> bool:
        """Bring the cohort up to date with the rows of ``delivery``.

        ``tables`` holds new rows of each clinical table by name. Returns False, changing
        nothing, if the delivery was applied before. Rows and cohort count as applied only
        when the new cohort is complete, so a delivery that was stopped can be given again.
        """
        if set(tables) != set(DELIVERED):
            raise ValueError(f"a delivery has the tables {sorted(DELIVERED)}, not {sorted(tables)}")
        notes = self.table.notes
        applied = notes.get("applied", [])
        if delivery in applied:
            return False
        folders = {t: list(notes.get("rows", {}).get(t, [])) for t in DELIVERED}
        for name, rows in tables.items():
            folders[name].append(f"{self.root}/received/{name}-{len(applied):06d}-{uuid.uuid4().hex[:12]}")
            rows.write.parquet(folders[name][-1])
        received = {t: self.spark.read.parquet(*paths) for t, paths in folders.items()}
        old = self.cohort()
        if old is None:
            cohort = self._build(received)
        else:
            stays = self._touched_stays(received, {t: self.spark.read.parquet(paths[-1]) for t, paths in folders.items()})
            cohort = old.join(stays.select("hadm_id"), "hadm_id", "left_anti").select(*old.columns)
            cohort = cohort.unionByName(self._build(_rows_of_stays(received, stays)))
        self.table.publish(cohort, {"applied": [*applied, delivery], "rows": folders})
        return True

    def _build(self, rows: dict[str, DataFrame]) -> DataFrame:
        return cohorts.build_cohort(rows["diagnoses_icd"], self.crosswalk, rows["patients"], rows["admissions"], rows["omr"],
                                    rows["prescriptions"], icd_code=self.icd_code)

    def _touched_stays(self, received: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
        """Stays with the disease whose patient or stay id occurs in the new rows. Counts go
        by stay id alone, so all patients recorded under a touched stay id belong to it."""
        stays = materialize(cohorts.cohort_stays(received["diagnoses_icd"], self.crosswalk, self.icd_code), "disease-stays")
        patients = reduce(DataFrame.unionByName, [new[t].select("subject_id") for t in DELIVERED]).distinct()
        ids = reduce(DataFrame.unionByName, [new[t].select("hadm_id") for t in ("diagnoses_icd", "prescriptions")]).distinct()
        touched = stays.join(patients, "subject_id", "left_semi").select("hadm_id")
        touched = touched.unionByName(stays.join(ids, "hadm_id", "left_semi").select("hadm_id")).distinct()
        return materialize(stays.join(touched, "hadm_id", "left_semi"), "touched-stays")


def _rows_of_stays(tables: dict[str, DataFrame], stays: DataFrame) -> dict[str, DataFrame]:
    """The rows of each clinical table that the cohort rows of ``stays`` depend on."""
    keys = {t: "hadm_id" if t in ("admissions", "diagnoses_icd", "prescriptions") else "subject_id" for t in DELIVERED}
    return {t: tables[t].join(stays.select(col(key)).distinct(), key, "left_semi").select(*tables[t].columns) for t, key in keys.items()}
