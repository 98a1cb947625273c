"""Hand-off jobs: tables written to and read back from Parquet and CSV, and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.columns import col
from cohortkit.session import Tables, work_path
from cohortkit.sources import files


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurement table after a write to and read from a new Parquet folder."""
    return files.parquet_roundtrip(Tables(spark, data_dir).omr, work_path(spark, "omr-parquet"))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions after a write to CSV with a header and a read with the same schema."""
    return files.csv_roundtrip(Tables(spark, data_dir).admissions, work_path(spark, "admissions-csv"))


def export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI, pressure and temperature measurement tables written as CSV when non-empty."""
    omr = Tables(spark, data_dir).omr
    name = col("result_name")
    tables = {
        "bmi": omr.filter(name.startswith("BMI")),
        "pressure": omr.filter(name.startswith("Blood Pressure")),
        "temperature": omr.filter(name == "Temperature"),
    }
    out = files.export_tables(spark, tables, work_path(spark, "export"))
    return out.filter(col("written")).select("table_name", "row_count")


def ingest_clinical_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five clinical tables read with declared schemas, missing tokens nulled and
    written as Parquet; per table the rows written and the NULL cells."""
    names = ["patients", "admissions", "diagnoses_icd", "omr", "prescriptions"]
    sources = {n: spark.read.schema(files.schema_of(n)).parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in names}
    return files.ingest_clinical_tables(spark, sources, work_path(spark, "clinical"))
