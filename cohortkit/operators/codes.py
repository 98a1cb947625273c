"""Diagnosis code sets, ICD-9 to ICD-10 conversion and concept-id lookups.

The crosswalk and concept maps are dictionaries of the coding systems, bounded by the
number of codes that exist (tens of thousands at most), not by the number of patients.
That bound is what makes broadcasting them safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, first_chars

# Concept ids of the standard vocabularies, keyed by the source value as written in the
# hospital records. Any other value maps to 0.
GENDER_CONCEPTS = {"M": 8507, "F": 8532}
RACE_CONCEPTS = {"WHITE": 8527, "BLACK/AFRICAN AMERICAN": 8516, "ASIAN": 8515, "HISPANIC/LATINO": 38003563}
ETHNICITY_CONCEPTS = {"HISPANIC/LATINO": 38003563, "NOT HISPANIC/LATINO": 38003564}
VISIT_CONCEPTS = {"EMERGENCY": 9203, "URGENT": 9203, "ELECTIVE": 9201, "OBSERVATION": 9202}
ADMITTED_FROM_CONCEPTS = {
    "EMERGENCY ROOM": 8870,
    "PHYSICIAN REFERRAL": 8870,
    "TRANSFER FROM HOSPITAL": 8863,
    "CLINIC REFERRAL": 8863,
}
DISCHARGED_TO_CONCEPTS = {"HOME": 8717, "TRANSFER TO HOSPITAL": 8717, "TRANSFER TO SNF": 8717, "DIED": 4216643}

NO_VALUE = "\x00"  # reads no cell of a mapping file as missing


def expand_code_set(crosswalk: DataFrame, prefix: str, root: bool = True) -> DataFrame:
    """ICD-9 and ICD-10 codes of crosswalk rows whose ICD-10 code starts with ``prefix``.

    With ``root`` both codes are first cut to 3 characters. Returns distinct non-NULL
    ``(code, version)``; a code coming from both columns appears once per version.
    """
    n = 3 if root else 0
    icd9, icd10 = first_chars(col("icd9cm"), n), first_chars(col("icd10cm"), n)
    rows = crosswalk.filter(icd10.startswith(prefix)).select(
        F.explode(
            F.array(
                F.struct(icd9.alias("code"), F.lit(9).alias("version")),
                F.struct(icd10.alias("code"), F.lit(10).alias("version")),
            )
        ).alias("c")
    )
    return rows.select("c.code", "c.version").filter(F.col("code").isNotNull()).distinct()


def first_match_map(crosswalk: DataFrame, key_col: str = "diagnosis_code", value_col: str = "icd10cm",
                    order_col: str = "line_no") -> DataFrame:
    """One row per source code: the target code of its first crosswalk line."""
    return crosswalk.filter(col(key_col).isNotNull()).groupBy(col(key_col).alias("__code")).agg(
        F.min_by(col(value_col), col(order_col)).alias("__converted")
    )


def standardize_codes(
    diagnoses: DataFrame,
    crosswalk: DataFrame,
    code_col: str = "icd_code",
    version_col: str = "icd_version",
    root: bool = True,
) -> DataFrame:
    """Add ``root_icd10_convert`` and its 3-character ``root``.

    A version-9 code (cut to 3 characters with ``root``) is looked up exactly in the
    crosswalk and takes the ICD-10 code of the matching line with the smallest line
    number, NULL when none matches; other versions keep their code as stored.
    """
    lookup = first_match_map(crosswalk)
    key = first_chars(col(code_col), 3 if root else 0)
    joined = diagnoses.join(lookup, (col(version_col) == 9) & (key == F.col("__code")), "left")
    converted = F.when(col(version_col) == 9, F.col("__converted")).otherwise(col(code_col))
    return joined.select(
        *[col(c) for c in diagnoses.columns],
        converted.alias("root_icd10_convert"),
        F.substring(converted, 1, 3).alias("root"),
    )


def concept_lookup(values: dict[str, int], source: Column) -> Column:
    """Exact, case- and space-sensitive lookup of a source value; unlisted or NULL is 0."""
    m = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    return F.coalesce(F.try_element_at(m, source), F.lit(0).cast("bigint"))


def map_concepts(df: DataFrame, mappings: dict[str, tuple[str, dict[str, int]]]) -> DataFrame:
    """Add one concept-id column per entry ``output -> (source column, mapping)``."""
    return df.select("*", *[concept_lookup(m, col(src)).alias(out) for out, (src, m) in mappings.items()])


def read_concept_map(spark: SparkSession, path: str, source_col: str = "source_value", concept_col: str = "concept_id") -> DataFrame:
    """The mapping file at ``path``, a CSV table with a header, as ``(source_value, concept_id)``
    with one row for each value. Of lines with the same value the first counts; an empty
    source value is an empty text. A concept id that is no whole number fails the read."""
    lines = spark.read.options(header="true", mode="FAILFAST", escape='"', nullValue=NO_VALUE, emptyValue="",
                               ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
    # A mapping file is a dictionary of one vocabulary and is read as one piece, so the row
    # numbers follow its lines.
    lines = lines.select(col(source_col).alias("source_value"), col(concept_col).cast("bigint").alias("concept_id"))
    lines = lines.coalesce(1).withColumn("line", F.monotonically_increasing_id())
    return lines.groupBy("source_value").agg(F.min_by("concept_id", "line").alias("concept_id"))


def map_to_concepts(df: DataFrame, source_col: str, concept_map: DataFrame, out_col: str, listed_col: str | None = None) -> DataFrame:
    """Add the concept id that ``concept_map`` gives for ``source_col``: compared by exact text,
    0 if the value is missing or not listed. ``listed_col`` tells listed values from others."""
    lookup = concept_map.select(F.col("source_value").alias("__source"), F.col("concept_id").alias("__concept"), F.lit(True).alias("__listed"))
    joined = df.join(lookup, col(source_col) == F.col("__source"), "left")
    new = [F.coalesce("__concept", F.lit(0).cast("bigint")).alias(out_col)]
    if listed_col:
        new.append(F.col("__listed").isNotNull().alias(listed_col))
    return joined.select(*[col(c) for c in df.columns], *new)


STAY_CONCEPTS = {
    "gender_concept_id": ("gender", GENDER_CONCEPTS),
    "race_concept_id": ("race", RACE_CONCEPTS),
    "ethnicity_concept_id": ("race", ETHNICITY_CONCEPTS),
    "visit_concept_id": ("admission_type", VISIT_CONCEPTS),
    "admitted_from_concept_id": ("admission_location", ADMITTED_FROM_CONCEPTS),
    "discharged_to_concept_id": ("discharge_location", DISCHARGED_TO_CONCEPTS),
}
