"""Cohort building, feature engineering, evaluation and OMOP mapping of longitudinal
hospital records on Spark DataFrames."""
