"""Exact duplicate texts by progressive refinement: length, prefix hash, full hash.

The first pass keys each text by its length and a hash of its first characters, both taken
from one scan. Keys that occur twice survive; they set bits in a filter of fixed size,
which later scans look up per row. Only rows that pass it have their whole text hashed,
and only they are grouped and joined: all other rows keep their place and never move.
A set bit shared by chance costs one needless hash, never a wrong answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.bit_filter import split_by_keys
from cohortkit.llm.columns import named, private_prefix, text_or_empty, without

PREFIX_CHARS = 64
# A text's copies spread over this many tasks when they look up which of them stays.
SPREAD = 32


@dataclass
class _Suspects:
    """Rows whose (length, prefix) occurs elsewhere, the rest, and the groups of equal texts."""

    rest: DataFrame
    rows: DataFrame
    groups: DataFrame
    key: list[str]
    prefix: str

    def looked_up(self, id_col: str) -> DataFrame:
        """``rows`` with their group's ``keep`` and ``size``."""
        part = self.prefix + "part"
        rows = self.rows.withColumn(part, F.pmod(F.xxhash64(named(id_col)), F.lit(SPREAD)).cast("int"))
        groups = self.groups.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        return rows.join(groups, [*self.key, part])


def _short_key(text: Column) -> Column:
    return F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX_CHARS))


def _refine(docs: DataFrame, id_col: str, text_col: str) -> _Suspects:
    p = private_prefix(docs)
    text = text_or_empty(text_col)
    repeated = docs.select(_short_key(text).alias(p + "short")).groupBy(p + "short").count().filter("count > 1")
    keyed = docs.withColumn(p + "short", _short_key(text))
    rest, suspects = split_by_keys(keyed, named(p + "short"), repeated, p + "short")
    rows = suspects.withColumn(p + "full", F.sha2(text, 256))
    key = [p + "short", p + "full"]
    groups = rows.groupBy(*key).agg(F.max(named(id_col)).alias(p + "keep"), F.count(F.lit(1)).alias(p + "size"))
    return _Suspects(rest, rows, groups, key, p)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id`` (the largest id among rows of the same text), ``group_size``
    and ``kept`` (whether this is the row that stays).

    A missing text equals the empty text. Rows that repeat the kept id together with its
    text are all marked ``kept``; ``drop_copies`` leaves one of them. Where every id of a
    group is missing, ``keep_id`` is NULL and its rows are kept. Input columns named like
    the three new ones are replaced. An empty table gives an empty table.
    """
    docs = without(docs, "keep_id", "group_size", "kept")
    s = _refine(docs, id_col, text_col)
    columns = [named(c) for c in docs.columns]
    found = s.looked_up(id_col).select(
        *columns,
        named(s.prefix + "keep").alias("keep_id"),
        named(s.prefix + "size").alias("group_size"),
        named(id_col).eqNullSafe(named(s.prefix + "keep")).alias("kept"),
    )
    alone = s.rest.select(
        *columns, named(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return alone.unionByName(found)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id.

    Missing and empty texts count as one text. Rows equal in id and text leave one row.
    """
    s = _refine(docs, id_col, text_col)
    columns = [named(c) for c in docs.columns]
    found = (
        s.looked_up(id_col)
        .filter(named(id_col).eqNullSafe(named(s.prefix + "keep")))
        .dropDuplicates(s.key)
        .select(*columns)
    )
    return s.rest.select(*columns).unionByName(found)


def copies_report(spark, data_dir: str) -> DataFrame:
    """For every document: which copy of its text stays, how many copies there are, and the
    SHA-256 digest of the text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = docs.select("doc_id", "text", F.sha2(text_or_empty("text"), 256).alias("text_sha256"))
    return mark_copies(digest).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


COPIES_REPORT_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
