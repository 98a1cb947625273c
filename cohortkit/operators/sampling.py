"""Exact-size, seeded, partitioning-independent splits and class balancing.

Membership is decided by the rank of a seeded hash of each row's key, so the same seed
and keys give the same members however the data is ordered or partitioned. Sizes are
exact, unlike ``randomSplit`` or ``sampleBy``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import col
from cohortkit.operators.ranking import hash_rank


def train_count(n: int, train_size: float | None = None, test_size: float | None = None) -> int:
    """``floor(train_size * n)`` training rows, or ``n - ceil(test_size * n)``."""
    if test_size is not None:
        return n - int(math.ceil(test_size * n))
    if train_size is None:
        train_size = 0.75
    return int(math.floor(train_size * n))


def split_random(
    df: DataFrame, key_cols, train_size: float | None = 0.7, test_size: float | None = None, seed: int = 0,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exactly the requested number of training rows."""
    n = df.count()
    n_train = train_count(n, train_size, test_size)
    ranked = hash_rank(df, key_cols, seed, group_sizes={0: n})
    return ranked.withColumn(split_col, F.when(F.col("__rank") <= n_train, "train").otherwise("test")).drop("__rank")


def class_quotas(sizes: dict, train_size: float) -> dict:
    """Training rows per class: floor of the share, plus one for the classes with the
    largest fractional parts until the total is ``floor(train_size * n)``."""
    n = sum(sizes.values())
    total = int(math.floor(train_size * n))
    exact = {c: train_size * m for c, m in sizes.items()}
    quotas = {c: int(math.floor(v)) for c, v in exact.items()}
    extra = total - sum(quotas.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - quotas[c]), str(c)))
    for c in order[: max(0, extra)]:
        quotas[c] += 1
    return quotas


def split_stratified(
    df: DataFrame, key_cols, label: str, train_size: float = 0.7, seed: int = 0, split_col: str = "split"
) -> DataFrame:
    """Exact-size split keeping class proportions; a class with one row is an error."""
    sizes = {r[0]: r[1] for r in df.groupBy(col(label)).count().collect()}
    single = [c for c, m in sizes.items() if m < 2]
    if single:
        raise ValueError(f"classes with a single row cannot be stratified: {single}")
    quotas = class_quotas(sizes, train_size)
    ranked = hash_rank(df, key_cols, seed, by=label, group_sizes=sizes)
    quota = F.create_map(*[x for c, q in quotas.items() if c is not None for x in (F.lit(c), F.lit(q))])
    limit = F.try_element_at(quota, col(label)) if None not in quotas else F.coalesce(
        F.try_element_at(quota, col(label)), F.lit(quotas[None]))
    return ranked.withColumn(split_col, F.when(F.col("__rank") <= limit, "train").otherwise("test")).drop("__rank")


def balance_classes(
    df: DataFrame, key_cols, label: str, seed: int = 42, positive=1, negative=0
) -> DataFrame:
    """All ``positive`` rows plus exactly as many ``negative`` rows, drawn without
    replacement by seeded hash rank. Fails when negatives are fewer than positives."""
    sizes = {r[0]: r[1] for r in df.filter(col(label).isin(positive, negative)).groupBy(col(label)).count().collect()}
    n_pos, n_neg = sizes.get(positive, 0), sizes.get(negative, 0)
    if n_neg < n_pos:
        raise ValueError(f"only {n_neg} negative rows for {n_pos} positive rows")
    negatives = df.filter(col(label) == F.lit(negative))
    chosen = hash_rank(negatives, key_cols, seed, group_sizes={0: n_neg}).filter(F.col("__rank") <= n_pos).drop("__rank")
    return df.filter(col(label) == F.lit(positive)).unionByName(chosen)
