"""Sharding by rendezvous hashing: every record key scores every shard, the best one wins.

A shard's score depends on the key and the shard alone, so adding a shard moves only the
records that it wins, and removing one moves only the records that it held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import named, text_or_empty, without
from cohortkit.operators.ranking import hash_rank


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, numbered from 0, that wins ``key``; shares follow ``weights``.

    Score: ``-weight / ln(u)`` with ``u`` uniform in (0, 1) from a hash of key and shard.
    A missing key is hashed like any other value, so all such rows share a shard. A weight
    of 0 gives a shard nothing.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must hold at least one positive number and no negative one")
    shards = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(w)).alias("w")) for i, w in enumerate(weights) if w > 0])

    def score(s: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(s["i"], key), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-s["w"] / F.log(u)).alias("score"), s["i"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def assign_shards(
    records: DataFrame, key_col: str, weights: list[float], shard_col: str = "shard", slot_col: str = "slot"
) -> DataFrame:
    """``records`` with the shard of each and its slot there: 0, 1, 2, ... without gaps, in
    an order drawn from a hash of the key.

    Slots are numbered inside small hash ranges on top of counted offsets, so no task holds
    a whole shard. Repeated keys share a shard and get slots of their own. Input columns
    named like the new ones are replaced.
    """
    placed = without(records, shard_col, slot_col).withColumn(shard_col, rendezvous_shard(named(key_col), weights))
    ranked = hash_rank(placed, [key_col], seed=17, by=shard_col)
    return ranked.withColumn(slot_col, F.col("__rank") - 1).drop("__rank")


def shard_documents(spark, data_dir: str, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` equal shards, with its slot and the shard
    that it would have if there were one more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = text_or_empty("text")
    slim = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(slim, "doc_id", [1.0] * shards)
    grown = rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", grown.alias("grown_shard"))
