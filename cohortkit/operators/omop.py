"""Mapping of cohort stays to the OMOP common data model tables.

Each mapping is a projection of the wide cohort table plus literal concept lookups, so it
runs in the same stage as its input; ``person`` and ``death`` aggregate per patient, and
conditions and drug exposures are written once to give each row an id of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, strip
from cohortkit.operators.codes import (
    ADMITTED_FROM_CONCEPTS,
    DISCHARGED_TO_CONCEPTS,
    ETHNICITY_CONCEPTS,
    GENDER_CONCEPTS,
    RACE_CONCEPTS,
    VISIT_CONCEPTS,
    concept_lookup,
)
from cohortkit.session import materialize

# Fixed concept ids of the OMOP vocabularies used by the mapping.
VISIT_TYPE_CONCEPT = 44818517
MEASUREMENT_TYPE_CONCEPT = 44818701
OPERATOR_EQUALS_CONCEPT = 4172703
DEATH_TYPE_CONCEPT = 38003569

# Measurement columns of the cohort: concept id, source value, unit concept id, unit.
MEASUREMENTS = {
    "bmi": (3038553, "BMI", 9529, "kg/m2"),
    "bp_systolic": (3004249, "Systolic BP", 8876, "mmHg"),
    "bp_diastolic": (3012888, "Diastolic BP", 8876, "mmHg"),
}


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def _lit_long(v: int):
    return F.lit(v).cast("bigint")


def omop_person(cohort: DataFrame, race_col: str = "race", ethnicity_col: str = "race") -> DataFrame:
    """One person row per patient, from the patient's earliest stay (then smallest visit
    id). Race and ethnicity concepts are both read from ``race_col``/``ethnicity_col``."""
    # Earliest admission first, stays without an admission time last, then smallest id.
    order = F.struct(col("admittime").isNull(), col("admittime"), col("hadm_id"))
    first = cohort.groupBy("subject_id").agg(
        F.min_by(F.struct(col("gender"), col("anchor_year"), col("age"), col(race_col).alias("__race"),
                          col(ethnicity_col).alias("__eth")), order).alias("p")
    )
    yob = (F.col("p.anchor_year") - F.col("p.age")).cast("int")
    return first.select(
        col("subject_id").cast("bigint").alias("person_id"),
        concept_lookup(GENDER_CONCEPTS, F.col("p.gender")).alias("gender_concept_id"),
        yob.alias("year_of_birth"),
        _null("int").alias("month_of_birth"),
        _null("int").alias("day_of_birth"),
        F.make_timestamp_ntz(yob, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("birth_datetime"),
        concept_lookup(RACE_CONCEPTS, F.col("p.__race")).alias("race_concept_id"),
        concept_lookup(ETHNICITY_CONCEPTS, F.col("p.__eth")).alias("ethnicity_concept_id"),
        _null("bigint").alias("location_id"),
        _null("bigint").alias("provider_id"),
        _null("bigint").alias("care_site_id"),
        col("subject_id").cast("string").alias("person_source_value"),
        F.col("p.gender").alias("gender_source_value"),
        _lit_long(0).alias("gender_source_concept_id"),
        F.col("p.__race").alias("race_source_value"),
        _lit_long(0).alias("race_source_concept_id"),
        F.col("p.__eth").alias("ethnicity_source_value"),
        _lit_long(0).alias("ethnicity_source_concept_id"),
    )


def omop_visit(cohort: DataFrame) -> DataFrame:
    """One visit_occurrence row per cohort stay."""
    return cohort.select(
        col("hadm_id").cast("bigint").alias("visit_occurrence_id"),
        col("subject_id").cast("bigint").alias("person_id"),
        concept_lookup(VISIT_CONCEPTS, col("admission_type")).alias("visit_concept_id"),
        col("admittime").cast("date").alias("visit_start_date"),
        col("admittime").cast("timestamp_ntz").alias("visit_start_datetime"),
        col("dischtime").cast("date").alias("visit_end_date"),
        col("dischtime").cast("timestamp_ntz").alias("visit_end_datetime"),
        _lit_long(VISIT_TYPE_CONCEPT).alias("visit_type_concept_id"),
        _null("bigint").alias("provider_id"),
        _null("bigint").alias("care_site_id"),
        col("hadm_id").cast("string").alias("visit_source_value"),
        _lit_long(0).alias("visit_source_concept_id"),
        concept_lookup(ADMITTED_FROM_CONCEPTS, col("admission_location")).alias("admitted_from_concept_id"),
        col("admission_location").alias("admitted_from_source_value"),
        concept_lookup(DISCHARGED_TO_CONCEPTS, col("discharge_location")).alias("discharged_to_concept_id"),
        col("discharge_location").alias("discharged_to_source_value"),
    )


ID_BITS = 60


def _digest_part(key_cols, first: int, digits: int) -> F.Column:
    """``digits`` hex digits of the key's MD5 digest, from the ``first`` one, as a number."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("\u0000")) for c in key_cols]
    digest = F.md5(F.concat_ws("\u0001", *parts))
    return F.conv(F.substring(digest, first, digits), 16, 10).cast("bigint")


def with_surrogate_id(rows: DataFrame, key_cols, id_col: str, bits: int = ID_BITS) -> DataFrame:
    """``rows`` with ``id_col``, a non-negative 63-bit id for each different natural key.

    The id is the start of the key's MD5 digest, ``bits`` long (a multiple of 4), so it is the
    same on every rerun and partitioning, and equal keys share it. Keys whose digests start
    alike are told apart by the ``63 - bits`` bits above it, which hold the key's place among
    them in the order of the rest of the digest. That needs one grouped pass over the keys;
    ``rows`` is read twice.
    """
    start, rest = _digest_part(key_cols, 1, bits // 4), _digest_part(key_cols, 17, 15)
    keys = rows.select(start.alias("__start"), rest.alias("__rest"))
    alike = keys.groupBy("__start").agg(F.min("__rest").alias("low"), F.max("__rest").alias("high")).filter("low < high")
    alike = materialize(alike.select("__start"), "shared-ids")
    if alike.isEmpty():
        return rows.withColumn(id_col, start)
    order = Window.partitionBy("__start").orderBy("__rest")
    places = keys.join(alike, "__start").distinct().withColumn("__place", F.row_number().over(order) - 1)
    places = materialize(places.filter("__place > 0"), "id-places")
    placed = rows.withColumn("__start", start).withColumn("__rest", rest).join(places, ["__start", "__rest"], "left")
    above = F.coalesce(F.col("__place"), F.lit(0)).cast("bigint") * F.lit(1 << bits)
    return placed.select(*[col(c) for c in rows.columns if c != id_col], (F.col("__start") + above).alias(id_col))


def omop_measurement(cohort: DataFrame) -> DataFrame:
    """One measurement row per non-NULL BMI, systolic and diastolic cell, dated at
    admission. The id is four times the stay's id plus the measurement's place in
    ``MEASUREMENTS``, so it is unique and needs no hash."""
    items = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(i).alias("place"), col(name).cast("double").alias("value"))
        for i, name in enumerate(MEASUREMENTS)
    ])
    long = cohort.select("subject_id", "hadm_id", "admittime", F.explode(items).alias("m")).select(
        "subject_id", "hadm_id", "admittime", F.col("m.name").alias("__name"), F.col("m.place").alias("__place"), F.col("m.value").alias("__value")
    ).filter(F.col("__value").isNotNull())

    def lookup(i: int, type_name: str):
        m = F.create_map(*[x for name, spec in MEASUREMENTS.items() for x in (F.lit(name), F.lit(spec[i]))])
        return F.element_at(m, F.col("__name")).cast(type_name)

    concept = lookup(0, "bigint")
    return long.select(
        (col("hadm_id").cast("bigint") * 4 + F.col("__place")).alias("measurement_id"),
        col("subject_id").cast("bigint").alias("person_id"),
        concept.alias("measurement_concept_id"),
        col("admittime").cast("date").alias("measurement_date"),
        col("admittime").cast("timestamp_ntz").alias("measurement_datetime"),
        _lit_long(MEASUREMENT_TYPE_CONCEPT).alias("measurement_type_concept_id"),
        _lit_long(OPERATOR_EQUALS_CONCEPT).alias("operator_concept_id"),
        F.col("__value").alias("value_as_number"),
        _null("bigint").alias("value_as_concept_id"),
        lookup(2, "bigint").alias("unit_concept_id"),
        _null("double").alias("range_low"),
        _null("double").alias("range_high"),
        _null("bigint").alias("provider_id"),
        col("hadm_id").cast("bigint").alias("visit_occurrence_id"),
        _null("bigint").alias("visit_detail_id"),
        lookup(1, "string").alias("measurement_source_value"),
        _lit_long(0).alias("measurement_source_concept_id"),
        lookup(3, "string").alias("unit_source_value"),
        F.col("__value").cast("string").alias("value_source_value"),
    )


def omop_death(cohort: DataFrame) -> DataFrame:
    """One death row per patient who died in a cohort stay with a known date of death."""
    died = cohort.filter((col("hospital_expire_flag") == 1) & col("dod").isNotNull())
    per = died.groupBy("subject_id").agg(F.min("dod").alias("dod"))
    return per.select(
        col("subject_id").cast("bigint").alias("person_id"),
        col("dod").cast("date").alias("death_date"),
        col("dod").cast("timestamp_ntz").alias("death_datetime"),
        _lit_long(DEATH_TYPE_CONCEPT).alias("death_type_concept_id"),
        _null("bigint").alias("cause_concept_id"),
        _null("string").alias("cause_source_value"),
        _null("bigint").alias("cause_source_concept_id"),
    )


def omop_condition(cohort: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One condition_occurrence row per distinct (patient, stay, ``seq_num``) diagnosis of a
    cohort stay, lasting from admission to discharge. No condition vocabulary is mapped."""
    keys = ["subject_id", "hadm_id", "seq_num"]
    codes = diagnoses.groupBy(*keys).agg(F.min("icd_code").alias("icd_code"))
    stays = cohort.groupBy("subject_id", "hadm_id").agg(F.min(F.struct("admittime", "dischtime")).alias("t"))
    rows = codes.join(stays.select("subject_id", "hadm_id", "t.*"), ["subject_id", "hadm_id"])
    return with_surrogate_id(materialize(rows, "conditions"), keys, "__id").select(
        F.col("__id").alias("condition_occurrence_id"),
        col("subject_id").cast("bigint").alias("person_id"),
        _lit_long(0).alias("condition_concept_id"),
        col("admittime").cast("date").alias("condition_start_date"),
        col("admittime").cast("timestamp_ntz").alias("condition_start_datetime"),
        col("dischtime").cast("date").alias("condition_end_date"),
        col("dischtime").cast("timestamp_ntz").alias("condition_end_datetime"),
        _lit_long(0).alias("condition_type_concept_id"),
        _lit_long(0).alias("condition_status_concept_id"),
        _null("string").alias("stop_reason"),
        _null("bigint").alias("provider_id"),
        col("hadm_id").cast("bigint").alias("visit_occurrence_id"),
        _null("bigint").alias("visit_detail_id"),
        col("icd_code").alias("condition_source_value"),
        _lit_long(0).alias("condition_source_concept_id"),
        _null("string").alias("condition_status_source_value"),
    )


def omop_drug_exposure(cohort: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """One drug_exposure row per distinct prescription row of a cohort stay. No drug
    vocabulary is mapped; the id belongs to the whole row."""
    rows = prescriptions.join(cohort.select("subject_id", "hadm_id"), ["subject_id", "hadm_id"], "left_semi")
    start, stop = col("starttime"), col("stoptime")
    return with_surrogate_id(materialize(rows.distinct(), "exposures"), prescriptions.columns, "__id").select(
        F.col("__id").alias("drug_exposure_id"),
        col("subject_id").cast("bigint").alias("person_id"),
        _lit_long(0).alias("drug_concept_id"),
        start.cast("date").alias("drug_exposure_start_date"),
        start.cast("timestamp_ntz").alias("drug_exposure_start_datetime"),
        stop.cast("date").alias("drug_exposure_end_date"),
        stop.cast("timestamp_ntz").alias("drug_exposure_end_datetime"),
        stop.cast("date").alias("verbatim_end_date"),
        _lit_long(0).alias("drug_type_concept_id"),
        _null("string").alias("stop_reason"),
        _null("int").alias("refills"),
        _null("double").alias("quantity"),
        _null("int").alias("days_supply"),
        _null("string").alias("sig"),
        _lit_long(0).alias("route_concept_id"),
        _null("string").alias("lot_number"),
        _null("bigint").alias("provider_id"),
        col("hadm_id").cast("bigint").alias("visit_occurrence_id"),
        _null("bigint").alias("visit_detail_id"),
        col("drug").alias("drug_source_value"),
        _lit_long(0).alias("drug_source_concept_id"),
        col("route").alias("route_source_value"),
        col("dose_unit_rx").alias("dose_unit_source_value"),
    )


def omop_drug_era(exposures: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """One drug_era row per continuous period in which a person took a drug.

    ``exposures`` are drug_exposure rows. One covers the dates from its start to its end, or its
    start alone if the end is missing or earlier; one without a start covers none and is left
    out. An era goes on while the next exposure starts at most ``max_gap_days`` after the latest
    date covered. Drugs are told apart by name, whatever its case and outer white space.
    Exposures are merged by start date first, so no window holds more than one row per date.
    """
    start = col("drug_exposure_start_date")
    drug = F.lower(strip(col("drug_source_value")))
    daily = exposures.filter(start.isNotNull()).groupBy("person_id", drug.alias("drug"), start.alias("start")).agg(
        F.max(F.greatest(start, col("drug_exposure_end_date"))).alias("end"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("person_id", "drug").orderBy("start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    apart = daily.withColumn("apart", F.datediff("start", F.max("end").over(earlier)))
    opens = F.coalesce(F.col("apart") > max_gap_days, F.lit(True))
    eras = apart.withColumn("opens", opens).withColumn("era", F.count_if("opens").over(in_order)).groupBy("person_id", "drug", "era").agg(
        F.min("start").alias("drug_era_start_date"), F.max("end").alias("drug_era_end_date"), F.sum("n").alias("drug_exposure_count"),
        F.sum(F.when(F.col("opens"), 0).otherwise(F.greatest(F.col("apart") - 1, F.lit(0)))).alias("gap_days"))
    return with_surrogate_id(materialize(eras, "eras"), ["person_id", "drug", "drug_era_start_date"], "drug_era_id").select(
        "drug_era_id", "person_id", _lit_long(0).alias("drug_concept_id"), F.col("drug").alias("drug_source_value"),
        "drug_era_start_date", "drug_era_end_date", "drug_exposure_count", "gap_days")


def omop_tables(cohort: DataFrame) -> dict[str, DataFrame]:
    """The four OMOP tables of a cohort, by table name."""
    return {
        "person": omop_person(cohort),
        "visit_occurrence": omop_visit(cohort),
        "measurement": omop_measurement(cohort),
        "death": omop_death(cohort),
    }
