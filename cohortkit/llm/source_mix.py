"""Mix sources to target weights by repeating or thinning their documents.

Sizes are summed per source, a budget is shared by weight, and each source gets a
repetition rate. A document appears floor(rate) times, and once more if a uniform number
hashed from its id falls below the rate's fraction. Each source tries a fixed set of hash
seeds and uses the one whose copies come nearest to its target, in one pass over sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import named, private_prefix, without

SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_budget(sizes: dict, weights: dict, budget: float, most_repeats: float) -> dict:
    """Each source's share of ``budget`` by weight, at most ``most_repeats`` times its size;
    what exceeds that is shared among the others by weight until no source exceeds it."""
    targets, open_sources, left = {}, {s for s in sizes if weights.get(s, 0) > 0}, float(budget)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > most_repeats * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / total for s in open_sources}
            break
        targets |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def _uniform(id_col: Column, seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed, id_col), 11) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list], dict],
    budget_share: float,
    most_repeats: float = 2.0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix
    holds the document; 0 leaves it out).

    ``weigh`` maps the list of sources, in code point order with a missing one last, to
    their weights. ``size`` defaults to the number of words in ``text``. The sources
    themselves, one row each, are the only thing the driver sees. Rows repeating an id draw
    alike. Sources without any words have target 0 and no copies. Input columns named like
    the four new ones are replaced.
    """
    size = count_words(F.col("text")) if size is None else size
    p = private_prefix(docs)
    sized = docs.withColumn(p + "size", size)
    per_source = sized.groupBy(named(source_col).alias("s")).agg(F.sum(p + "size").alias("n")).collect()
    sizes = {r["s"]: int(r["n"]) for r in per_source}
    ordered = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    targets = share_budget(sizes, weigh(ordered), budget_share * sum(sizes.values()), most_repeats)
    rates = {s: targets[s] / sizes[s] if sizes[s] else 0.0 for s in ordered}
    kind = docs.select(named(source_col)).schema[0].dataType.simpleString()
    spark = docs.sparkSession

    def table(rows: list, extra: str) -> DataFrame:
        """One row per source: bounded by the number of sources, so it is broadcast."""
        return F.broadcast(spark.createDataFrame(rows, f"{p}source {kind}, {extra}"))

    same = named(source_col).eqNullSafe(F.col(p + "source"))
    plan = table([(s, rates[s] - int(rates[s])) for s in ordered], f"{p}part double")
    extra = [
        F.sum(F.when(_uniform(named(id_col), F.lit(k)) < F.col(p + "part"), F.col(p + "size")).otherwise(0)).alias(f"k{k}")
        for k in range(SEEDS)
    ]
    tried = {r["s"]: r for r in sized.join(plan, same).groupBy(named(source_col).alias("s")).agg(*extra).collect()}
    rows = []
    for s in ordered:
        wanted = targets[s] - int(rates[s]) * sizes[s]
        seed = min(range(SEEDS), key=lambda k: abs(tried[s][f"k{k}"] - wanted))
        rows.append((s, sizes[s], targets[s], int(rates[s]), rates[s] - int(rates[s]), seed))
    chosen = table(rows, f"{p}total long, {p}target double, {p}whole int, {p}part double, {p}seed int")
    drawn = (_uniform(named(id_col), F.col(p + "seed")) < F.col(p + "part")).cast("int")
    kept = without(docs, "size", "source_size", "target", "copies").columns
    return sized.join(chosen, same).select(
        *[named(c) for c in kept],
        F.col(p + "size").alias("size"),
        F.col(p + "total").alias("source_size"),
        F.col(p + "target").alias("target"),
        (F.col(p + "whole") + drawn).alias("copies"),
    )


def repeat_documents(mixed: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each row as often as its ``copies`` say, without that column."""
    p = private_prefix(mixed)
    times = F.explode(F.array_repeat(F.lit(0), named(copies_col)))
    return mixed.withColumn(p + "copy", times).drop(p + "copy", copies_col)


def cycled_weights(sources: list, cycle: tuple = (3, 1, 2)) -> dict:
    """Weights that repeat ``cycle`` over the sources in order."""
    return {s: cycle[i % len(cycle)] for i, s in enumerate(sources)}


def mixture_plan(spark, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 3, 1, 2 in
    turn and none repeated more than twice; returns the words taken from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    slim = docs.select("doc_id", "source", count_words(F.col("text")).alias("words"))
    mixed = mix_sources(slim, cycled_weights, 1.5, 2.0, size=F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
