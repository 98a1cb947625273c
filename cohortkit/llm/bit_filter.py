"""A membership filter of bounded size for keys, looked up row by row without a shuffle.

Every key sets one of about four million bits, kept as at most 65,536 rows of 64 bits, so
the table that is broadcast never exceeds 1 MB. A caller with many keys may ask for up to
eight times as many. Rows that miss surely lack the key; rows that hit may hold it and go on
to an exact join. When very many keys fill the filter, more rows hit and move, but results
stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import named, private_prefix

WORDS = 1 << 16
MOST_WORDS = 8 * WORDS


def words_for(keys: int) -> int:
    """Rows of 64 bits that leave at least eight bits for each key, up to ``MOST_WORDS``."""
    return min(MOST_WORDS, max(WORDS, 1 << (keys // 8).bit_length()))


def _place(key: Column, words: int) -> tuple[Column, Column]:
    h = F.xxhash64(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))
    return F.pmod(F.shiftright(h, 6), F.lit(words)).cast("int"), bit


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame, key_col: str,
                  words: int = WORDS) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` is surely not among ``keys``, and those
    whose ``key`` may be."""
    p = private_prefix(rows)
    word, bit = _place(named(key_col), words)
    bits = keys.groupBy(word.alias(p + "word")).agg(F.bit_or(bit).alias(p + "bits"))
    word, bit = _place(key, words)
    looked_up = rows.withColumn(p + "word", word).withColumn(p + "bit", bit).join(F.broadcast(bits), p + "word", "left")
    hit = F.coalesce(F.col(p + "bits").bitwiseAND(F.col(p + "bit")) != 0, F.lit(False))
    columns = [named(c) for c in rows.columns]
    return looked_up.filter(~hit).select(*columns), looked_up.filter(hit).select(*columns)


def remove_keys(rows: DataFrame, id_col: str, dropped: DataFrame, dropped_col: str) -> DataFrame:
    """``rows`` without those whose id is in ``dropped``; only possible matches are shuffled."""
    p = private_prefix(rows)
    gone = dropped.select(named(dropped_col).alias(p + "gone"))
    clear, hits = split_by_keys(rows, named(id_col), gone, p + "gone")
    return clear.unionByName(hits.join(gone, named(id_col) == named(p + "gone"), "left_anti"))
