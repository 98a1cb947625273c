"""Plan checks: no row-at-a-time Python, no cartesian products, no window over all rows
of a table, and filters and column pruning reach the Parquet scans."""

import re

import pytest

from cohortkit.plans import cohort_jobs, steps, timeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_without_partition(plan: str) -> list[str]:
    # A window operator prints as "Window [exprs], [partition keys], [order]"; without
    # partition keys only the order list follows the expressions.
    return [line for line in plan.splitlines()
            if "Window [" in line and re.search(r" AS [^\],]+\], \[[^\]]*\]$", line.rstrip())]


@pytest.mark.parametrize("job", [cohort_jobs.cohort_of, timeline.asof_nearest, timeline.followup_exists,
                                 timeline.readmission_partition, timeline.closest_measurement,
                                 cohort_jobs.readmission_rates])
def test_no_slow_operators(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert not _windows_without_partition(plan)


def test_global_as_of_windows_only_over_the_bucket_summary(spark, sf_small):
    # Without a key the carry window has no partition keys, but it runs over one row per
    # time bucket, never over the measurements themselves.
    lines = _windows_without_partition(_plan(timeline.asof_global(spark, sf_small)))
    assert len(lines) == 1 and "__edge_b" in lines[0]


def test_scans_are_pruned_and_filtered(spark, sf_small):
    plan = _plan(steps.semi_join(spark, sf_small))
    assert "PushedFilters: [IsNotNull(icd_code)" in plan or "IsNotNull(hadm_id)" in plan
    diag_scan = [line for line in plan.splitlines() if "diagnoses_icd" in line and "ReadSchema" in line]
    assert all("seq_num" not in line for line in diag_scan)
