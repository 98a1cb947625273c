"""Jobs against their reference SQL in DuckDB, on regular and deliberately dirty tables."""

import os

import pytest

from cohortkit.plans import codesets, cohort_jobs, feature_jobs, omop_jobs, quality_jobs, steps, timeline, trend_jobs
from cohortkit.streaming import jobs as streams
from helpers import assert_same

CASES = [
    (timeline.followup_exists, timeline.FOLLOWUP_SQL),
    (timeline.readmission_partition, timeline.READMISSION_PARTITION_SQL),
    (timeline.asof_backward, timeline.LATEST_BMI_SQL),
    (timeline.asof_forward, timeline.EARLIEST_BMI_SQL),
    (timeline.asof_nearest, timeline.NEAREST_BMI_SQL),
    (timeline.asof_global, timeline.LATEST_EGFR_SQL),
    (steps.count_by, steps.STAYS_PER_INSURANCE_SQL),
    (steps.diagnosis_count, steps.DIAGNOSES_PER_STAY_SQL),
    (steps.medication_count, steps.PRESCRIPTIONS_PER_STAY_SQL),
    (steps.distinct_keys, steps.PRESCRIBED_STAYS_SQL),
    (steps.contingency_table, steps.TYPE_BY_INSURANCE_SQL),
    (steps.class_counts, steps.LABEL_COUNTS_SQL),
    (steps.select_features, steps.SELECTED_ADMISSION_COLUMNS_SQL),
    (steps.rename_drop, steps.RENAMED_ADMISSIONS_SQL),
    (steps.drop_missing, steps.COMPLETE_SYNTHETIC_VISITS_SQL),
    (steps.filter_rows, steps.ADULT_SURVIVOR_STAYS_SQL),
    (steps.merge, steps.DIAGNOSES_WITH_ADMISSION_SQL),
    (steps.semi_join, steps.HEART_FAILURE_PRESCRIPTIONS_SQL),
    (steps.extract_measurement, steps.BMI_ROWS_SQL),
    (steps.find_unique_ids, steps.HEART_FAILURE_STAYS_SQL),
    (steps.cast_columns, steps.CAST_SYNTHETIC_SQL),
    (steps.to_numeric, steps.NUMERIC_MEASUREMENTS_SQL),
    (steps.combine_features, steps.PULSE_PRESSURE_SQL),
    (steps.date_to_ordinal, steps.STAY_DAY_ORDINALS_SQL),
    (steps.derive_demographics, steps.DEMOGRAPHICS_SQL),
    (steps.parse_vitals, steps.PARSED_VITALS_SQL),
    (steps.mortality_label, steps.DEATH_LABELS_SQL),
    (steps.sort_limit, steps.FIRST_FIVE_STAYS_SQL),
    (codesets.expand_code_set, codesets.HEART_FAILURE_CODE_SET_SQL),
    (codesets.standardize_codes, codesets.CONVERTED_CODES_SQL),
    (codesets.map_concepts, codesets.STAY_CONCEPTS_SQL),
    (quality_jobs.percentiles, quality_jobs.STAY_HOURS_PERCENTILES_SQL),
    (quality_jobs.roc_auc, quality_jobs.LOS_DEATH_AUC_SQL),
    (quality_jobs.domain_constraint, quality_jobs.PLAUSIBLE_SHARE_SQL),
    (cohort_jobs.converted_code_cohort, cohort_jobs.CONVERTED_CODE_COHORT_SQL),
    (cohort_jobs.disease_cohort_sizes, cohort_jobs.DISEASE_COHORT_SIZES_SQL),
    (streams.cohort_stays_stream, steps.HEART_FAILURE_STAYS_SQL),
    (timeline.closest_measurement, timeline.CLOSEST_VITALS_SQL),
    (cohort_jobs.build_cohort, cohort_jobs.HEART_FAILURE_COHORT_SQL),
    (steps.length_of_stay, steps.STAY_LENGTH_SQL),
    (cohort_jobs.readmission_rates, cohort_jobs.READMISSION_RATES_SQL),
    (cohort_jobs.cohort_attrition, cohort_jobs.COHORT_ATTRITION_SQL),
    (trend_jobs.vitals_trend, trend_jobs.VITALS_TREND_SQL),
    (cohort_jobs.attach_patient_info, cohort_jobs.PATIENT_INFO_SQL),
    (cohort_jobs.mortality_study_table, cohort_jobs.MORTALITY_STUDY_SQL),
    (cohort_jobs.readmission_cohort, cohort_jobs.READMISSION_COHORT_SQL),
    (omop_jobs.omop_visit, omop_jobs.OMOP_VISIT_SQL),
    (omop_jobs.omop_death, omop_jobs.OMOP_DEATH_SQL),
    (omop_jobs.omop_person, omop_jobs.OMOP_PERSON_SQL),
    (steps.union_labelled, steps.REAL_AND_SYNTHETIC_SQL),
    (feature_jobs.standardize, feature_jobs.ZSCORES_SQL),
    (feature_jobs.standardize_fit_apply, feature_jobs.REAL_SCALED_SYNTHETIC_HOURS_SQL),
    (quality_jobs.spearman, quality_jobs.AGE_HOURS_SPEARMAN_SQL),
    (quality_jobs.cramers_v, quality_jobs.TYPE_INSURANCE_CRAMERS_V_SQL),
    (quality_jobs.correlation_ratio, quality_jobs.TYPE_HOURS_ETA_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, data_dir), data_dir, sql, rel=1e-6)
