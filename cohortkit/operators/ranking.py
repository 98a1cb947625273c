"""Global ranks and running totals without funnelling a whole table through one task.

A window without ``partitionBy`` sorts every row in a single task. Instead, rows are cut
into ordered buckets (by the top bits of a uniform hash, or by approximate quantiles of
a value), each bucket is counted or summed, the small table of per-bucket offsets is
broadcast, and the window runs inside each bucket. Only the per-bucket summaries, whose
number is chosen from the row count, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import col

SIGN_BIT = -(2**63)


def seeded_hash(seed: int, key_cols) -> Column:
    """A 64-bit hash of the key under a seed, mapped so that signed order equals the
    unsigned order of the hash bits. Stable across reruns and partitionings."""
    h = F.xxhash64(F.lit(int(seed)), *[col(k) for k in key_cols])
    return h.bitwiseXOR(F.lit(SIGN_BIT))


def _bits_for(n: int, rows_per_bucket: int) -> int:
    return max(0, min(20, math.ceil(math.log2(max(1.0, n / rows_per_bucket)))))


def hash_rank(
    df: DataFrame,
    key_cols,
    seed: int,
    by: str | None = None,
    rows_per_bucket: int = 2_000_000,
    group_sizes: dict | None = None,
) -> DataFrame:
    """Add ``__rank``: the 1-based position of each row, within its ``by`` group, in the
    order of a seeded hash of ``key_cols`` (ties by the key itself).

    The hash's top bits form equal-sized ordered buckets; one grouped count gives each
    bucket's offset, and ``row_number`` runs only inside a bucket.
    """
    key_cols = list(key_cols)
    h = seeded_hash(seed, key_cols)
    if group_sizes is None:
        n = df.count()
    else:
        n = max(group_sizes.values(), default=0)
    bits = _bits_for(n, rows_per_bucket)
    bucket = F.shiftrightunsigned(F.col("__h"), 64 - bits) if bits else F.lit(0).cast("long")
    group = F.col(by) if by else F.lit(0)
    hashed = df.withColumn("__h", h).withColumn("__bk", bucket).withColumn("__grp", group)
    counts = hashed.groupBy("__grp", "__bk").agg(F.count(F.lit(1)).alias("__cnt")).collect()
    offsets, running = [], {}
    for r in sorted(counts, key=lambda r: (str(r["__grp"]), r["__bk"])):
        g = r["__grp"]
        offsets.append((g, r["__bk"], running.get(g, 0)))
        running[g] = running.get(g, 0) + r["__cnt"]
    spark = df.sparkSession
    gtype = dict(hashed.dtypes)["__grp"]
    off = spark.createDataFrame(offsets, f"__ogrp {gtype}, __obk bigint, __off bigint")
    # Rows without a group form a group of their own.
    same = F.col("__grp").eqNullSafe(F.col("__ogrp")) & (F.col("__bk") == F.col("__obk"))
    joined = hashed.join(F.broadcast(off), same, "inner").drop("__ogrp", "__obk")
    w = Window.partitionBy("__grp", "__bk").orderBy("__h", *[col(k) for k in key_cols])
    return joined.withColumn("__rank", F.col("__off") + F.row_number().over(w)).drop("__h", "__bk", "__grp", "__off")


def running_totals(df: DataFrame, order_col: str, value_cols, rows_per_bucket: int = 2_000_000,
                   with_totals: bool = False):
    """Add ``cum_{v}``: the sum of ``v`` over all rows with ``order_col`` at or below the
    current row's (inclusive, ascending). ``order_col`` must be unique and non-NULL, as it
    is after grouping by it.

    Buckets come from approximate quantiles of ``order_col`` (exact ranks are not needed,
    only ordered cut points); offsets per bucket are a broadcast table. With
    ``with_totals`` the grand totals of ``value_cols``, known from the per-bucket sums,
    are returned as well: ``(frame, totals)``.
    """
    from pyspark.ml.feature import Bucketizer

    value_cols = list(value_cols)
    n = df.count()
    k = max(1, min(4096, math.ceil(n / rows_per_bucket)))
    x = df.withColumn("__o", col(order_col).cast("double"))
    if k > 1:
        probs = [i / k for i in range(1, k)]
        cuts = sorted(set(x.approxQuantile("__o", probs, 1.0 / (4 * k))))
        splits = [-math.inf, *cuts, math.inf]
        x = Bucketizer(splits=splits, inputCol="__o", outputCol="__bkd").transform(x).withColumn(
            "__bk", F.col("__bkd").cast("long")).drop("__bkd")
    else:
        x = x.withColumn("__bk", F.lit(0).cast("long"))
    sums = x.groupBy("__bk").agg(*[F.sum(col(v)).alias(f"__s{i}") for i, v in enumerate(value_cols)]).collect()
    rows, acc = [], [0.0] * len(value_cols)
    for r in sorted(sums, key=lambda r: r["__bk"]):
        rows.append((r["__bk"], *acc))
        acc = [a + float(r[f"__s{i}"] or 0) for i, a in enumerate(acc)]
    schema = "__bk bigint, " + ", ".join(f"__off{i} double" for i in range(len(value_cols)))
    off = df.sparkSession.createDataFrame(rows, schema)
    joined = x.join(F.broadcast(off), "__bk", "inner")
    w = Window.partitionBy("__bk").orderBy("__o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cums = [(F.col(f"__off{i}") + F.sum(col(v)).over(w)).alias(f"cum_{v}") for i, v in enumerate(value_cols)]
    out = joined.select(*[col(c) for c in df.columns], *cums)
    return (out, acc) if with_totals else out


def grouped_average_ranks(long: DataFrame, group_col: str, value_col: str, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """``(group, value, rank)`` for every distinct non-NULL value of every group: the
    ascending rank of the value among the group's rows, tied rows sharing their mean rank.

    All groups are ranked in one pass: distinct values are counted per group, cut into
    ordered buckets at approximate quantiles computed per group, and running counts run
    inside (group, bucket) partitions on top of broadcast per-bucket offsets. Only cut
    points and bucket sums, bounded by groups x buckets, reach the driver.
    """
    g, v = col(group_col), col(value_col)
    counts = long.filter(v.isNotNull()).groupBy(g.alias("__g"), v.cast("double").alias("__v")).agg(
        F.count(F.lit(1)).cast("double").alias("__n"))
    sizes = {r["__g"]: r["count"] for r in counts.groupBy("__g").count().collect()}
    k = max(1, min(4096, math.ceil(max(sizes.values(), default=0) / rows_per_bucket)))
    if k > 1:
        probs = F.array(*[F.lit(i / k) for i in range(1, k)])
        cut_rows = counts.groupBy("__g").agg(F.percentile_approx("__v", probs, 4 * k).alias("c")).collect()
        cuts = F.create_map(*[x for r in cut_rows for x in (F.lit(r["__g"]), F.array(*[F.lit(float(c)) for c in
                                                                                       sorted(set(r["c"]))]))])
        bucket = F.size(F.filter(F.element_at(cuts, F.col("__g")), lambda c: c <= F.col("__v"))).cast("long")
    else:
        bucket = F.lit(0).cast("long")
    keyed = counts.withColumn("__bk", bucket)
    sums = keyed.groupBy("__g", "__bk").agg(F.sum("__n").alias("__s")).collect()
    offsets, running = [], {}
    for r in sorted(sums, key=lambda r: (str(r["__g"]), r["__bk"])):
        offsets.append((r["__g"], r["__bk"], running.get(r["__g"], 0.0)))
        running[r["__g"]] = running.get(r["__g"], 0.0) + float(r["__s"])
    gtype = dict(keyed.dtypes)["__g"]
    off = long.sparkSession.createDataFrame(offsets, f"__g {gtype}, __bk bigint, __off double")
    w = Window.partitionBy("__g", "__bk").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = keyed.join(F.broadcast(off), ["__g", "__bk"], "inner")
    rank = F.col("__off") + F.sum("__n").over(w) - (F.col("__n") - 1) / 2
    return ranked.select(F.col("__g").alias(group_col), F.col("__v").alias(value_col), rank.alias("rank"))
