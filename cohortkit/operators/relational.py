"""Projections, filters, joins and simple aggregates over DataFrames.

Each function takes DataFrames and column names and returns a lazy DataFrame, so the
steps chain with ``DataFrame.transform`` and Catalyst sees one plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import (
    FRACTIONAL_TYPES,
    col,
    first_chars,
    is_missing,
    lenient_number,
)
from cohortkit.session import materialize


def select_features(df: DataFrame, columns, ignore_missing: bool = False) -> DataFrame:
    """Keep ``columns`` in the listed order. Names match exactly, case included; a name the
    table lacks is an error unless ``ignore_missing``, which skips it."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing and not ignore_missing:
        raise KeyError(f"columns not in the table: {missing}")
    return df.select(*[col(c) for c in columns if c in present])


def rename_drop(df: DataFrame, rename: dict | None = None, drop=()) -> DataFrame:
    """Rename columns by a map and drop others; remaining columns keep their order."""
    rename = rename or {}
    unknown = [c for c in list(rename) + list(drop) if c not in df.columns]
    if unknown:
        raise KeyError(f"columns not in the table: {unknown}")
    drop = set(drop)
    return df.select(*[col(c).alias(rename.get(c, c)) for c in df.columns if c not in drop])


def drop_missing(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with a NULL (or NaN, in floating columns) in any column of ``subset``
    (all columns by default). Empty strings are values."""
    names = list(subset) if subset else df.columns
    if not names:
        return df
    bad = reduce(lambda a, b: a | b, [is_missing(df, n) for n in names])
    return df.filter(~bad)


def extract_measurement(
    df: DataFrame,
    literal: str,
    match_type: str = "startswith",
    name_col: str = "result_name",
    value_col: str = "result_value",
) -> DataFrame:
    """Keep rows whose name starts with, ends with or equals ``literal``; the value column
    is renamed to the literal and the name column dropped. No aggregation."""
    name = col(name_col)
    predicates = {
        "startswith": name.startswith(literal),
        "endswith": name.endswith(literal),
        "full_match": name == F.lit(literal),
    }
    if match_type not in predicates:
        raise ValueError(f"match_type must be one of {sorted(predicates)}, not {match_type!r}")
    kept = df.filter(predicates[match_type])
    return kept.select(
        *[col(c).alias(literal) if c == value_col else col(c) for c in kept.columns if c != name_col]
    )


def find_unique_ids(df: DataFrame, match_on, target_col: str, id_cols, match_on_first: int = 0) -> DataFrame:
    """Distinct ``id_cols`` of rows whose ``target_col``, cut to its first ``match_on_first``
    characters (0 keeps it whole), is in ``match_on``. The list is not cut; rows with a
    NULL id are ignored. Aggregation is partial before the shuffle, so hot ids cost little."""
    ids = list(id_cols)
    matched = df.filter(first_chars(col(target_col), match_on_first).isin(list(match_on)))
    not_null = reduce(lambda a, b: a & b, [col(c).isNotNull() for c in ids])
    return matched.filter(not_null).select(*[col(c) for c in ids]).distinct()


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where ``condition`` is true (NULL fails)."""
    return df.filter(F.expr(condition) if isinstance(condition, str) else condition)


def cast_columns(df: DataFrame, dtype_map: dict) -> DataFrame:
    """Strict cast by a name-to-type map. A type name containing 'datetime' parses a
    zone-less timestamp. Unknown columns fail at once; values that cannot be cast fail
    when the plan runs (ANSI casts). Doubles cast to integers truncate toward zero."""
    unknown = [c for c in dtype_map if c not in df.columns]
    if unknown:
        raise KeyError(f"columns not in the table: {unknown}")
    aliases = {"float": "double", "float64": "double", "int64": "bigint", "int32": "int", "str": "string",
               "object": "string", "bool": "boolean"}

    def cast_one(name: str, type_name: str) -> Column:
        t = str(type_name).lower()
        c = col(name)
        if "datetime" in t:
            return F.to_timestamp_ntz(c.cast("string")) if not isinstance(
                df.schema[name].dataType, (T.TimestampNTZType, T.TimestampType, T.DateType)
            ) else c.cast("timestamp_ntz")
        target = aliases.get(t, t)
        return c.cast(target)

    return df.select(*[cast_one(c, dtype_map[c]).alias(c) if c in dtype_map else col(c) for c in df.columns])


def to_numeric(df: DataFrame, columns) -> DataFrame:
    """Lenient numbers: numeric columns pass through (NaN becomes NULL); text becomes a
    double when it is a decimal literal after stripping white space, else NULL."""
    targets = set(columns)
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if f.name in targets:
            if isinstance(f.dataType, FRACTIONAL_TYPES):
                c = F.when(~F.isnan(c), c).cast("double")
            elif isinstance(f.dataType, T.NumericType):
                c = c.cast("double")
            else:
                c = lenient_number(c.cast("string"))
        out.append(c.alias(f.name))
    return df.select(*out)


def combine_features(df: DataFrame, feature1: str, feature2: str, operation: str = "add") -> DataFrame:
    """Add ``{feature1}_{operation}_{feature2}``: the sum, difference or product of two
    columns (text columns are concatenated by ``add``). NULL in either gives NULL."""
    a, b = col(feature1), col(feature2)
    both_text = all(isinstance(df.schema[n].dataType, T.StringType) for n in (feature1, feature2))
    ops = {
        "add": (F.concat(a, b) if both_text else a + b),
        "subtract": a - b,
        "multiply": a * b,
    }
    if operation not in ops:
        raise ValueError(f"operation must be one of {sorted(ops)}, not {operation!r}")
    return df.withColumn(f"{feature1}_{operation}_{feature2}", ops[operation])


def split_pattern(separator: str) -> str:
    """A one-character separator is literal; a longer one is a regular expression."""
    if len(separator) == 1:
        return "\\" + separator if not separator.isalnum() else separator
    return separator


def expand_width(df: DataFrame, feature: str, separator: str) -> int:
    """The largest number of parts of ``feature`` split on ``separator`` (one aggregate)."""
    width = df.agg(F.max(F.size(F.split(col(feature), split_pattern(separator))))).first()[0]
    return int(width or 0)


def expand_feature(df: DataFrame, feature: str, separator: str, width: int | None = None) -> DataFrame:
    """Split a text column into ``{feature}_0 .. {feature}_{k-1}`` in place of the source.

    ``k`` is the widest row unless given; shorter rows are padded with NULL and parts
    stay untrimmed text. Passing ``width`` skips the aggregate pass.
    """
    k = expand_width(df, feature, separator) if width is None else width
    parts = F.split(col(feature), split_pattern(separator))
    out = []
    for c in df.columns:
        if c == feature:
            out.extend(F.get(parts, i).alias(f"{feature}_{i}") for i in range(k))
        else:
            out.append(col(c))
    return df.select(*out)


def count_by(df: DataFrame, groupby, output_colname: str) -> DataFrame:
    """Per key, the non-NULL count of the first non-key column (the row count when only
    keys exist). Rows with a NULL key are dropped, not grouped."""
    keys = [groupby] if isinstance(groupby, str) else list(groupby)
    others = [c for c in df.columns if c not in keys]
    counted = F.count(col(others[0])) if others else F.count(F.lit(1))
    not_null = reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys])
    return df.filter(not_null).groupBy(*[col(k) for k in keys]).agg(counted.alias(output_colname))


def distinct_keys(df: DataFrame, keys, drop_null: bool = True) -> DataFrame:
    """Distinct key tuples, leaving out tuples with a NULL when ``drop_null``."""
    keys = list(keys)
    out = df.select(*[col(k) for k in keys])
    if drop_null:
        out = out.filter(reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys]))
    return out.distinct()


def contingency_table(df: DataFrame, a: str, b: str, count_col: str = "n") -> DataFrame:
    """Counts of each occurring pair of values, long form; NULL is its own category."""
    return df.groupBy(col(a), col(b)).agg(F.count(F.lit(1)).alias(count_col))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-NULL label and the number of distinct labels on every row. The label
    count is read from the (small) grouped result, so no step gathers rows in one task."""
    counts = df.filter(col(label).isNotNull()).groupBy(col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = materialize(counts, "class-counts")
    return counts.withColumn("n_labels", F.lit(counts.count()).cast("bigint"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Type and non-missing count (neither NULL nor NaN) of every column, in table order,
    computed by a single aggregate and unpivoted."""
    fields = df.schema.fields
    counts = [F.count_if(~is_missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    wide = df.agg(*counts)
    pairs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def sort_limit(df: DataFrame, by, n: int = 5) -> DataFrame:
    """The first ``n`` rows under an ascending multi-key sort with NULLs last. Spark plans
    this as a per-partition top-n followed by a final merge, never a full sort."""
    return df.orderBy(*[col(c).asc_nulls_last() for c in by]).limit(n)


def union_labelled(tables: dict[str, DataFrame], label_col: str = "source") -> DataFrame:
    """Union all by column name with a constant label per input; columns missing on one
    side are NULL there. Columns: label, then the first table's, then new ones in order."""
    parts = [t.select(F.lit(name).alias(label_col), *[col(c) for c in t.columns]) for name, t in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def merge(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join on same-named keys where NULL keys match each other.

    Keys appear once (from the side that keeps all rows, coalesced for ``outer``);
    clashing non-key columns get ``suffixes``; repeated keys multiply rows. The NULL-safe
    equality is planned as an ordinary hash/sort-merge key, so adaptive execution can
    still broadcast a small side or split a skewed key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("left", "right", "inner", "outer"):
        raise ValueError(f"how must be left, right, inner or outer, not {how!r}")
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    clash = set(lcols) & set(rcols)

    lname = {c: (c + suffixes[0] if c in clash else c) for c in lcols}
    rname = {c: (c + suffixes[1] if c in clash else c) for c in rcols}
    lk = {k: f"__lk{i}" for i, k in enumerate(keys)}
    rk = {k: f"__rk{i}" for i, k in enumerate(keys)}
    l2 = left.select(*[col(c).alias(lk[c]) if c in lk else col(c).alias(lname[c]) for c in left.columns])
    r2 = right.select(*[col(c).alias(rk[c]) if c in rk else col(c).alias(rname[c]) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(lk[k]).eqNullSafe(F.col(rk[k])) for k in keys])
    joined = l2.join(r2, cond, "full_outer" if how == "outer" else how)

    def key_col(k: str) -> Column:
        if how == "right":
            return F.col(rk[k]).alias(k)
        if how == "outer":
            return F.coalesce(F.col(lk[k]), F.col(rk[k])).alias(k)
        return F.col(lk[k]).alias(k)

    out = [key_col(c) if c in lk else col(lname[c]) for c in left.columns]
    out += [col(rname[c]) for c in rcols]
    return joined.select(*out)


def semi_join(df: DataFrame, keys_df: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``, each once however many matches."""
    return df.join(keys_df, on=on, how="left_semi").select(*[col(c) for c in df.columns])
