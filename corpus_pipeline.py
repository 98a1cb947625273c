"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it left, and reads them from a Parquet
table, so a lost executor or a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.exact_dedup import drop_copies
from cohortkit.llm.near_dedup import drop_near_duplicates
from cohortkit.llm.nnls_packing import pack_documents
from cohortkit.llm.quality_pu import keep_good
from cohortkit.llm.source_mix import cycled_weights, mix_sources, repeat_documents
from cohortkit.llm.token_records import read_tokenizer
from cohortkit.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources weigh 3, 1, 2 in turn.

    Columns that the mixture doesn't read go through under other names, so none can clash
    with those that it adds.
    """
    names = [c if c in ("doc_id", "text", "source") else f"column_{i}" for i, c in enumerate(docs.columns)]
    mixed = mix_sources(docs.toDF(*names), cycled_weights, budget_share=1.5)
    return repeat_documents(mixed).select(*names).toDF(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in windows of 1024 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mixture", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
