"""Readers and writers: delimited ingest, typed scans, Parquet and CSV hand-offs, exports.

Every writer targets a folder given by the caller; nothing here deletes anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import INTEGER_PATTERN, MISSING_TOKENS, NUMBER_PATTERN, col

# Declared schemas of the clinical tables, in file column order.
CLINICAL_SCHEMAS = {
    "patients": "subject_id bigint, gender string, anchor_age int, anchor_year int, "
    "anchor_year_group string, dod date",
    "admissions": "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
    "deathtime timestamp_ntz, admission_type string, admission_location string, discharge_location string, "
    "insurance string, language string, marital_status string, race string, hospital_expire_flag int",
    "diagnoses_icd": "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version int",
    "omr": "subject_id bigint, chartdate date, seq_num int, result_name string, result_value string",
    "prescriptions": "subject_id bigint, hadm_id bigint, pharmacy_id bigint, poe_id string, "
    "order_provider_id string, starttime timestamp_ntz, stoptime timestamp_ntz, drug_type string, drug string, "
    "formulary_drug_cd string, prod_strength string, dose_val_rx string, dose_unit_rx string, route string, "
    "doses_per_24_hrs double",
    "icd_crosswalk": "line_no int, diagnosis_code string, diagnosis_description string, icd9cm string, "
    "icd10cm string",
}

# CSV options that keep text exactly: no trimming, RFC 4180 quote doubling, UTF-8.
_CSV_EXACT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}

# Private characters that stand for NULL and for empty text in files.
NULL_MARK, EMPTY_MARK = "\ue000", "\ue001"

_SEPARATORS = {"csv": ",", "txt": "\t", "tsv": "\t"}
_COMPRESSIONS = {"gz", "gzip", "bz2", "zst", "lz4", "snappy", "deflate"}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a clinical table."""
    return T._parse_datatype_string(CLINICAL_SCHEMAS[name])


def describe_path(path: str) -> tuple[str, str | None, str]:
    """Separator, compression and stem from the dot-separated parts of a file name.

    ``admissions.csv.gz`` gives (",", "gz", "admissions"). An unknown format is an error.
    """
    base = os.path.basename(path.rstrip("/"))
    parts = base.split(".")
    stem, suffixes = parts[0], [p.lower() for p in parts[1:]]
    formats = [p for p in suffixes if p in _SEPARATORS]
    if len(formats) != 1:
        raise ValueError(f"cannot tell the format of {base!r}: expected one of .csv, .txt or .tsv")
    compression = next((p for p in suffixes if p in _COMPRESSIONS), None)
    return _SEPARATORS[formats[0]], compression, stem


def null_missing_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Text cells equal to a missing-value token become NULL; NaN doubles become NULL."""
    token_list = list(tokens)
    out = []
    for field in df.schema.fields:
        c = col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(~c.isin(token_list), c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(field.name))
    return df.select(*out)


def _read_text_table(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return spark.read.options(**_CSV_EXACT).option("sep", sep).option("mode", "FAILFAST").csv(path)


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Type of each text column from its non-null values, in one aggregate pass.

    All integer literals give bigint, all decimal literals double, anything else string.
    """
    checks = []
    for name in df.columns:
        c = col(name)
        checks.append(F.bool_and(c.isNull() | c.rlike(INTEGER_PATTERN)).alias(f"i{len(checks)}"))
        checks.append(F.bool_and(c.isNull() | c.rlike(NUMBER_PATTERN)).alias(f"d{len(checks) - 1}"))
    row = df.agg(*checks).first()
    types = {}
    for i, name in enumerate(df.columns):
        is_int, is_num = row[2 * i], row[2 * i + 1]
        types[name] = "bigint" if is_int else ("double" if is_num else "string")
    return types


def ingest_delimited(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    usecols=(),
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Convert a delimited file (``.csv``, ``.txt``/``.tsv``, optionally ``.gz``) to Parquet.

    Columns are matched by header name and kept in file order; an empty ``usecols`` keeps
    all. Missing tokens become NULL. Without a ``schema``, integer and decimal columns are
    typed by one aggregate pass and everything else, dates included, stays text; passing a
    schema skips that pass. The table is written to ``{output_dir}/{stem}.parquet`` and the
    written table is returned.
    """
    sep, _, stem = describe_path(input_path)
    raw = _read_text_table(spark, input_path, sep)
    wanted = set(usecols or ())
    missing = wanted - set(raw.columns)
    if missing:
        raise KeyError(f"columns not in the file header: {sorted(missing)}")
    keep = [c for c in raw.columns if not wanted or c in wanted]
    text = null_missing_tokens(raw.select(*[col(c) for c in keep]))
    if schema is None:
        types = infer_column_types(text)
    else:
        declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        types = {f.name: f.dataType.simpleString() for f in declared.fields}
    typed = text.select(*[col(c).cast(types.get(c, "string")).alias(c) for c in keep])
    out_path = f"{output_dir.rstrip('/')}/{stem}.parquet"
    typed.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def typed_scan(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", **options: str) -> DataFrame:
    """Read a delimited file with a declared schema. A value that does not parse as its
    declared type fails the read (FAILFAST) instead of turning into NULL. ``options`` are
    further ones of Spark's CSV reader.

    Quoted line breaks belong to their value, and quoted empty text stays apart from an empty
    field, which is NULL. As line breaks don't end a row, one file is one task: large extracts
    should come in parts, or be read with ``multiLine="false"`` if no value has line breaks.
    """
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    rows = (
        spark.read.options(**{"multiLine": "true", "emptyValue": EMPTY_MARK, **_CSV_EXACT, **options})
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(declared)
        .csv(path)
    )
    texts = {f.name for f in declared.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.when(col(c) != EMPTY_MARK, col(c)).when(col(c).isNotNull(), "").alias(c) if c in texts else col(c)
                         for c in rows.columns])


def _check_not_reading(df: DataFrame, path: str) -> None:
    target = path.rstrip("/")
    for f in df.inputFiles():
        plain = f.split("://", 1)[-1].lstrip("/")
        if plain.startswith(target.split("://", 1)[-1].lstrip("/")):
            raise ValueError(f"cannot write to {path}: the table is read from there")


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the table read back from it."""
    _check_not_reading(df, path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV with a header, keeping text exactly (spaces, quotes, non-ASCII)."""
    df.write.mode("errorifexists").options(**_CSV_EXACT, **options).csv(path)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back with its own schema.

    A private character marks NULL, so empty text stays empty text, and quoted line breaks
    are read as part of their value. Such files can't be split, so parts are kept small.
    """
    _check_not_reading(df, path)
    write_csv(df, path, nullValue=NULL_MARK, maxRecordsPerFile="1000000")
    return typed_scan(df.sparkSession, path, df.schema, nullValue=NULL_MARK)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each non-empty table as a CSV folder named after it.

    Returns (table_name, row_count, written, path) per table. The count is taken first
    (it reads only the columns the table's filters need); empty tables are not written.
    """
    rows = []
    for name, table in tables.items():
        n = table.count()
        path = f"{output_dir.rstrip('/')}/{name}"
        if n > 0:
            write_csv(table, path)
        rows.append((name, n, n > 0, path if n > 0 else None))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, written boolean, path string"
    )


def ingest_clinical_tables(
    spark: SparkSession, sources: dict[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each clinical table with its declared schema to ``{output_dir}/{name}.parquet``.

    Missing-value tokens and NaN become NULL before writing. Returns per table the rows
    written and the NULL cells after conversion, counted from the written Parquet files
    (whose footers make the row count free).
    """
    rows = []
    for name, table in sources.items():
        declared = schema_of(name)
        typed = table.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
        clean = null_missing_tokens(typed)
        path = f"{output_dir.rstrip('/')}/{name}.parquet"
        clean.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        nulls = sum(F.count_if(col(c).isNull()) for c in written.columns)
        stats = written.agg(F.count(F.lit(1)).alias("n"), nulls.alias("nulls")).first()
        rows.append((name, stats["n"], stats["nulls"]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, null_cells bigint")
