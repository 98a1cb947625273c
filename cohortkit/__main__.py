"""Run a named job over a data folder and write its result as Parquet.

    spark-submit --py-files cohortkit.zip -m cohortkit build_cohort /data/hosp /data/out/cohort
    python -m cohortkit --list
"""

from __future__ import annotations

import argparse
import inspect

from cohortkit.plans import (
    codesets,
    cohort_jobs,
    experiments,
    feature_jobs,
    file_jobs,
    omop_jobs,
    profile_jobs,
    quality_jobs,
    risk_jobs,
    steps,
    study_jobs,
    timeline,
    trend_jobs,
    utility_jobs,
)
from cohortkit.streaming import jobs as streams

MODULES = (steps, timeline, codesets, cohort_jobs, feature_jobs, quality_jobs, omop_jobs, profile_jobs, utility_jobs, file_jobs, experiments,
           trend_jobs, risk_jobs, study_jobs, streams)


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. build_cohort")
    parser.add_argument("data_dir", nargs="?", help="folder holding {table}.parquet")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir or not args.output:
        parser.error("give a known job name, a data folder and an output folder")
    from cohortkit.session import build_session

    spark = build_session()
    registry[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
