"""Column association measures for data-quality and synthetic-data checks.

Every measure is computed for all requested column pairs in a fixed number of jobs:
column pairs are exploded into rows and reduced by grouped aggregates, so adding columns
adds rows, not jobs.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import FRACTIONAL_TYPES, col, nan_to_null
from cohortkit.operators.ranking import grouped_average_ranks
from cohortkit.session import materialize


def _numeric(df: DataFrame, name: str) -> Column:
    c = col(name)
    if isinstance(df.schema[name].dataType, FRACTIONAL_TYPES):
        c = nan_to_null(c)
    return c.cast("double")


def _category(name: str) -> Column:
    return col(name).cast("string")


def _pearson(a: Column, b: Column) -> list[Column]:
    return [F.covar_pop(a, b), F.stddev_pop(a), F.stddev_pop(b)]


def _corr_value(cov, sa, sb):
    if cov is None or not sa or not sb:
        return None
    return float(cov) / (float(sa) * float(sb))


def spearman_matrix(df: DataFrame, columns) -> dict[tuple[str, str], float | None]:
    """Spearman correlation of every pair of ``columns`` (diagonal included). A column
    with a NULL or NaN, or a constant one, gives NULL in all its cells."""
    columns = list(columns)
    if not columns:
        return {}
    checks = df.agg(*[F.count_if(_numeric(df, c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    usable = [c for i, c in enumerate(columns) if checks[f"n{i}"] == 0]
    if usable:
        # One narrow row per cell, ranked in one pass. A single join, whatever the number of
        # columns, gives each cell its rank, and a row's ranks are gathered by its number.
        cells = F.array(*[F.struct(F.lit(i).alias("g"), _numeric(df, c).alias("v")) for i, c in enumerate(usable)])
        numbered = df.select(F.monotonically_increasing_id().alias("row"), cells.alias("cells"))
        long = materialize(numbered.select("row", F.inline("cells").alias("g", "v")), "cells")
        ranks = materialize(grouped_average_ranks(long.select("g", "v"), "g", "v"), "ranks")
        ranked = long.join(ranks, ["g", "v"]).groupBy("row").agg(
            *[F.max(F.when(F.col("g") == i, F.col("rank"))).alias(f"__r{i}") for i in range(len(usable))])
    place = {c: f"__r{i}" for i, c in enumerate(usable)}
    pairs = [(a, b) for a, b in combinations_with_replacement(usable, 2)]
    result: dict[tuple[str, str], float | None] = {(a, b): None for a in columns for b in columns}
    if pairs:
        aggs = []
        for i, (a, b) in enumerate(pairs):
            ra, rb = F.col(place[a]), F.col(place[b])
            aggs += [x.alias(f"p{i}_{j}") for j, x in enumerate(_pearson(ra, rb))]
        row = ranked.agg(*aggs).first()
        for i, (a, b) in enumerate(pairs):
            v = _corr_value(row[f"p{i}_0"], row[f"p{i}_1"], row[f"p{i}_2"])
            if v is not None:
                v = max(-1.0, min(1.0, v))
            result[(a, b)] = result[(b, a)] = v
    return result


def spearman(df: DataFrame, a: str, b: str) -> float | None:
    """Spearman rank correlation of two numeric columns."""
    return spearman_matrix(df, [a, b])[(a, b)] if a != b else spearman_matrix(df, [a])[(a, a)]


def cramers_v_matrix(df: DataFrame, columns) -> dict[tuple[str, str], float | None]:
    """Cramér's V of every pair of categorical ``columns`` (NULL is a category), without
    continuity or bias correction, from one grouped count over exploded column pairs.
    ``chi2 / n = sum(o^2 / (row * col)) - 1`` needs only the occurring cells."""
    columns = list(columns)
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    if not pairs:
        return {}
    cells = F.array(*[F.struct(F.lit(k).alias("k"), _category(columns[i]).alias("a"), _category(columns[j]).alias("b"))
                      for k, (i, j) in enumerate(pairs)])
    obs = df.select(F.explode(cells).alias("c")).groupBy("c.k", "c.a", "c.b").agg(F.count(F.lit(1)).alias("o"))
    rows_t = obs.groupBy("k", "a").agg(F.sum("o").alias("ra"))
    cols_t = obs.groupBy("k", "b").agg(F.sum("o").alias("cb"))
    # NULL categories must join too, hence the NULL-safe keys.
    joined = obs.alias("o").join(rows_t.alias("r"), (F.col("o.k") == F.col("r.k")) & F.col("o.a").eqNullSafe(F.col("r.a"))) \
        .join(cols_t.alias("c"), (F.col("o.k") == F.col("c.k")) & F.col("o.b").eqNullSafe(F.col("c.b")))
    per_pair = joined.groupBy(F.col("o.k").alias("k")).agg(
        (F.sum(F.col("o.o") * F.col("o.o") / (F.col("ra") * F.col("cb"))) - 1).alias("phi2"),
        F.count_distinct(F.coalesce(F.col("o.a"), F.lit("\u0000null"))).alias("r"),
        F.count_distinct(F.coalesce(F.col("o.b"), F.lit("\u0000null"))).alias("q"),
    ).collect()
    result: dict[tuple[str, str], float | None] = {}
    for row in per_pair:
        i, j = pairs[row["k"]]
        m = min(row["r"], row["q"]) - 1
        v = None if m <= 0 else (max(0.0, float(row["phi2"])) / m) ** 0.5
        if v is not None:
            v = min(1.0, v)
        result[(columns[i], columns[j])] = result[(columns[j], columns[i])] = v
    return result


def cramers_v(df: DataFrame, a: str, b: str) -> float | None:
    return cramers_v_matrix(df, [a, b])[(a, b)]


def correlation_ratio_matrix(df: DataFrame, categorical, numeric) -> dict[tuple[str, str], float | None]:
    """Eta squared (between-group over total sum of squares) of every numeric column by
    every categorical column; 0 when the total is 0, NULL when the numeric column has a
    NULL or NaN."""
    categorical, numeric = list(categorical), list(numeric)
    if not categorical or not numeric:
        return {}
    checks = df.agg(*[F.count_if(_numeric(df, c).isNull()).alias(f"n{i}") for i, c in enumerate(numeric)]).first()
    usable = [c for i, c in enumerate(numeric) if checks[f"n{i}"] == 0]
    result = {(c, x): None for c in categorical for x in numeric}
    pairs = [(c, x) for c in categorical for x in usable]
    if not pairs:
        return result
    items = F.array(*[F.struct(F.lit(k).alias("k"), _category(c).alias("g"), _numeric(df, x).alias("x"))
                      for k, (c, x) in enumerate(pairs)])
    groups = df.select(F.explode(items).alias("i")).groupBy("i.k", "i.g").agg(
        F.count(F.lit(1)).alias("n"), F.avg("i.x").alias("m"), (F.var_pop("i.x") * F.count(F.lit(1))).alias("ss"),
    )
    overall = groups.groupBy("k").agg((F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mu"))
    per_pair = groups.join(overall, "k").groupBy("k").agg(
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("mu"), 2)).alias("between"),
        F.sum(F.col("ss") + F.col("n") * F.pow(F.col("m") - F.col("mu"), 2)).alias("total"),
        F.sum(F.col("n") * F.col("mu") * F.col("mu")).alias("scale"),
    ).collect()
    for row in per_pair:
        c, x = pairs[row["k"]]
        total = float(row["total"] or 0.0)
        # A constant column leaves only rounding noise in both sums: treat it as 0 / 0.
        if total <= 1e-12 * max(1.0, float(row["scale"] or 0.0)):
            result[(c, x)] = 0.0
        else:
            result[(c, x)] = min(1.0, float(row["between"]) / total)
    return result


def correlation_ratio(df: DataFrame, categories: str, values: str) -> float | None:
    return correlation_ratio_matrix(df, [categories], [values])[(categories, values)]


def mixed_correlation(df: DataFrame, discrete, columns=None) -> DataFrame:
    """Long association matrix over ``columns`` (all by default): Spearman for numeric
    pairs, Cramér's V for discrete pairs, eta squared for mixed pairs; symmetric, with the
    diagonal computed. Columns: column_a, column_b, method, value."""
    columns = list(columns or df.columns)
    discrete = [c for c in columns if c in set(discrete)]
    numeric = [c for c in columns if c not in set(discrete)]
    sp = spearman_matrix(df, numeric)
    cv = cramers_v_matrix(df, discrete)
    eta = correlation_ratio_matrix(df, discrete, numeric)
    rows = []
    for a in columns:
        for b in columns:
            if a in numeric and b in numeric:
                rows.append((a, b, "spearman", sp.get((a, b))))
            elif a in discrete and b in discrete:
                rows.append((a, b, "cramers_v", cv.get((a, b))))
            else:
                c, x = (a, b) if a in discrete else (b, a)
                rows.append((a, b, "correlation_ratio", eta.get((c, x))))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, method string, value double")


def domain_constraint(df: DataFrame, constraint: str | Column, out_col: str = "domain_constraint_score") -> DataFrame:
    """Share of all rows for which ``constraint`` (a Spark SQL expression or Column) is
    true. NaN counts as missing, and a NULL result counts as a violation."""
    clean = df.select(*[
        (nan_to_null(col(f.name)) if isinstance(f.dataType, FRACTIONAL_TYPES) else col(f.name)).alias(f.name)
        for f in df.schema.fields
    ])
    pred = F.expr(constraint) if isinstance(constraint, str) else constraint
    return clean.agg(F.avg(F.coalesce(pred, F.lit(False)).cast("double")).alias(out_col))

