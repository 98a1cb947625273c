"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """The column called exactly ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def private_prefix(df: DataFrame) -> str:
    """A prefix that no column of ``df`` starts with, for an operator's own columns."""
    taken = [c.lower() for c in df.columns]
    prefix = "__own"
    while any(c.startswith(prefix) for c in taken):
        prefix += "_"
    return prefix + "_"


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add under ``names``."""
    out = {n.lower() for n in names}
    return df.select(*[named(c) for c in df.columns if c.lower() not in out])


def text_or_empty(name: str) -> Column:
    return F.coalesce(named(name), F.lit(""))


def fold(id_col: str, folds: int = 5) -> Column:
    """A document's fold: the crc32 of its id written as text, modulo ``folds``; a
    missing id counts as the empty text."""
    return F.crc32(F.coalesce(named(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def in_small_batches(texts: DataFrame, rows: int = 400) -> DataFrame:
    """``texts``, with the session set to hand Python tasks at most ``rows`` rows at a time:
    whole texts are long, and workers keep the memory of their largest batch."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(texts.sparkSession.conf.get(name)) <= rows:
        texts.sparkSession.conf.set(name, str(rows))
    return texts
