"""Incremental jobs with Structured Streaming.

Each job reads a table as a stream, writes through a checkpointed query and returns the
table its sink has produced. A restart with the same checkpoint and output folders
resumes after the last committed batch: the checkpoint's offset log decides which input
is new, and every sink write is idempotent per batch, so rows are neither lost nor
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, first_chars
from cohortkit.operators.cohort import parse_vitals
from cohortkit.session import work_path
from cohortkit.sources.files import schema_of
from cohortkit.sources.versions import VersionedTable


def _stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """``{data_dir}/{table}.parquet`` as a stream: a folder is watched for new files; a
    single file is picked out of its folder by name. A batch takes all files that have
    arrived, or at most ``files_per_batch``."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm, fs, p = _listing(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _listing(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, path


def _trigger(writer, processing_time: str | None):
    """Process what is available and stop, or keep running every ``processing_time``."""
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def medication_counts_stream(spark: SparkSession, prescriptions: DataFrame, out_dir: str, checkpoint: str,
                             processing_time: str | None = None) -> DataFrame:
    """Per-stay prescription counts kept up to date as rows arrive.

    Each micro-batch is counted, added to the stored counts and published as the table's next
    version together with its batch id; a batch that is replayed after a failure is then
    known and skipped. Late rows simply count in their batch. With ``processing_time`` (e.g.
    ``"1 minute"``) the query keeps running and ``current_medication_counts`` reads the table
    at any time; otherwise it processes what has arrived and stops.
    """
    table = VersionedTable(spark, out_dir)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.notes.get("batch", -1):
            return
        counts = batch.filter(col("hadm_id").isNotNull()).groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_medications"))
        known = table.read()
        if known is not None:
            counts = known.unionByName(counts).groupBy("hadm_id").agg(F.sum("n_medications").alias("n_medications"))
        table.publish(counts, {"batch": batch_id})

    query = _trigger(prescriptions.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint),
                     processing_time).start()
    if not processing_time:
        _run(query)
    return current_medication_counts(spark, out_dir)


def current_medication_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the last finished batch; empty before the first."""
    counts = VersionedTable(spark, out_dir).read()
    return counts if counts is not None else spark.createDataFrame([], "hadm_id bigint, n_medications bigint")


def medication_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription counts per stay, maintained from a stream of prescription rows."""
    root = work_path(spark, "medication-counts")
    return medication_counts_stream(spark, _stream(spark, data_dir, "prescriptions"), f"{root}/table",
                                    f"{root}/checkpoint")


def append_vitals(spark: SparkSession, omr: DataFrame, table: str, checkpoint: str,
                  processing_time: str | None = None) -> DataFrame:
    """Append numeric vitals parsed from a stream of measurement rows to a Parquet table
    through the exactly-once file sink; returns the table (once caught up, unless
    ``processing_time`` keeps the query running)."""
    query = _trigger(parse_vitals(omr).writeStream.format("parquet").option("path", table)
                     .option("checkpointLocation", checkpoint).outputMode("append"), processing_time).start()
    if not processing_time:
        _run(query)
    return spark.read.parquet(table)


def vitals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric vitals parsed from measurement rows as they arrive."""
    root = work_path(spark, "vitals")
    return append_vitals(spark, _stream(spark, data_dir, "omr"), f"{root}/table", f"{root}/checkpoint")


def append_cohort_stays(spark: SparkSession, diagnoses: DataFrame, table: str, checkpoint: str,
                        codes=("I50", "428"), processing_time: str | None = None) -> DataFrame:
    """Append each stay once, the first time a diagnosis row whose first 3 characters are
    in ``codes`` arrives; the set of stays already emitted lives in the query's
    checkpointed state, so a restart neither repeats nor loses stays."""
    hits = diagnoses.filter(first_chars(col("icd_code"), 3).isin(list(codes))).filter(
        col("subject_id").isNotNull() & col("hadm_id").isNotNull()).select("subject_id", "hadm_id")
    query = _trigger(hits.dropDuplicates(["subject_id", "hadm_id"]).writeStream.format("parquet")
                     .option("path", table).option("checkpointLocation", checkpoint).outputMode("append"),
                     processing_time).start()
    if not processing_time:
        _run(query)
    return spark.read.parquet(table)


def cohort_stays_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-failure stays, each emitted once, maintained from a stream of diagnoses."""
    root = work_path(spark, "cohort-stays")
    return append_cohort_stays(spark, _stream(spark, data_dir, "diagnoses_icd"), f"{root}/table",
                               f"{root}/checkpoint")
