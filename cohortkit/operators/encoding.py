"""Feature encoding with separate fit and transform halves.

Fitting returns small Python objects (vocabularies, moments) computed by one distributed
aggregate; transforming is a single ``select`` of column expressions, so it also works on
streaming frames and never needs an action.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import NUMBER_PATTERN, col, is_missing, positional, to_double

NAN_CATEGORY = "nan"


def distinguish_case(df: DataFrame) -> None:
    """Let the session tell column names apart by case: indicator columns are named after
    values such as ``URGENT`` and ``Urgent``, and could not be written otherwise."""
    df.sparkSession.conf.set("spark.sql.caseSensitive", "true")


def fit_vocabulary(tables, columns) -> dict[str, list[str | None]]:
    """Sorted distinct values per column over one or more tables; NULL (``None``) last.

    The distinct values are found by a distributed aggregate (partial on every task) and
    only the vocabulary itself reaches the driver, which needs it to name the columns.
    """
    tables = [tables] if isinstance(tables, DataFrame) else list(tables)
    columns = list(columns)
    if not columns:
        return {}
    parts = []
    for t in tables:
        pairs = F.array(*[F.struct(F.lit(i).alias("i"), col(c).cast("string").alias("v")) for i, c in enumerate(columns)])
        parts.append(t.select(F.explode(pairs).alias("p")).select("p.i", "p.v"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = union.distinct().collect()
    vocab: dict[str, list] = {c: [] for c in columns}
    has_null = {c: False for c in columns}
    for r in found:
        name = columns[r["i"]]
        if r["v"] is None:
            has_null[name] = True
        else:
            vocab[name].append(r["v"])
    return {c: sorted(vocab[c]) + ([None] if has_null[c] else []) for c in columns}


def indicator_name(column: str, value: str | None) -> str:
    return f"{column}_{NAN_CATEGORY if value is None else value}"


def indicators(column: str, categories, strict: bool = True) -> list[Column]:
    """0.0/1.0 columns ``{column}_{value}``; NULL is the category 'nan'. With ``strict``,
    a value outside the vocabulary fails the job instead of giving all zeros."""
    c = col(column).cast("string")
    hits = [(c.isNull() if v is None else c.eqNullSafe(F.lit(v))).cast("double") for v in categories]
    if strict and categories:
        known = [v for v in categories if v is not None]
        ok = (c.isin(known) if known else F.lit(False)) | (c.isNull() if None in categories else F.lit(False))
        unseen = F.concat(F.lit(f"unseen category in {column}: "), F.coalesce(c, F.lit("NULL")))
        hits[0] = F.when(ok, hits[0]).otherwise(F.raise_error(unseen).cast("double"))
    return [h.alias(indicator_name(column, v)) for h, v in zip(hits, categories)]


def one_hot(df: DataFrame, columns, vocabulary: dict | None = None, strict: bool = True) -> DataFrame:
    """Replace ``columns`` by indicator columns appended after the remaining columns, in
    the order of ``columns``. The vocabulary is fitted on ``df`` unless given."""
    distinguish_case(df)
    columns = list(columns)
    vocab = vocabulary or fit_vocabulary(df, columns)
    check_names(df, columns, vocab)
    rest = [col(c) for c in df.columns if c not in columns]
    new = [x for c in columns for x in indicators(c, vocab[c], strict)]
    return df.select(*rest, *new)


def check_names(df: DataFrame, columns, vocab) -> None:
    """Indicator names must not repeat an existing column name exactly."""
    kept = {c for c in df.columns if c not in columns}
    names = [indicator_name(c, v) for c in columns for v in vocab[c]]
    dup = (set(names) & kept) | {n for n in names if names.count(n) > 1}
    if dup:
        raise ValueError(f"indicator columns would repeat existing names: {sorted(dup)}")


def numeric_columns(df: DataFrame, columns) -> set[str]:
    """Columns whose every non-NULL value reads as a number (one aggregate for all text
    columns; numeric types qualify without a pass)."""
    text = [c for c in columns if not isinstance(df.schema[c].dataType, (T.NumericType, T.BooleanType))]
    numeric = {c for c in columns if c not in text}
    if text:
        row = df.agg(*[F.bool_and(col(c).isNull() | F.trim(col(c)).rlike(NUMBER_PATTERN)).alias(f"t{i}")
                       for i, c in enumerate(text)]).first()
        numeric |= {c for i, c in enumerate(text) if row[i] is not False}
    return numeric


def auto_encode(
    df: DataFrame,
    columns,
    vocabulary: dict | None = None,
    keep=(),
    tail=(),
    in_place: bool = True,
) -> DataFrame:
    """Numeric columns become doubles (NaN to NULL); all others are one-hot encoded.

    With ``in_place`` the indicator columns stand where their source column stood;
    otherwise all numeric columns come first and the indicator groups after ``tail``.
    ``keep`` columns lead the output unchanged and ``tail`` columns follow the features.
    """
    distinguish_case(df)
    columns = list(columns)
    numeric = numeric_columns(df, columns)
    categorical = [c for c in columns if c not in numeric]
    vocab = vocabulary or fit_vocabulary(df, categorical)
    feature_cols: list[Column] = []
    encoded: list[Column] = []
    for c in columns:
        if c in numeric:
            feature_cols.append(to_double(df, c).alias(c))
        elif in_place:
            feature_cols.extend(indicators(c, vocab[c]))
        else:
            encoded.extend(indicators(c, vocab[c]))
    return df.select(*[col(k) for k in keep], *feature_cols, *[col(t) for t in tail], *encoded)


@dataclass(frozen=True)
class Scaler:
    """Fitted z-score parameters: column -> (mean, population standard deviation)."""

    moments: dict

    def transform(self, df: DataFrame) -> DataFrame:
        renamed, names = positional(df)
        out = []
        for f in df.schema.fields:
            c = F.col(names[f.name])
            if f.name in self.moments:
                mean, sd = self.moments[f.name]
                x = F.when(~is_missing(renamed, names[f.name]), c.cast("double"))
                if mean is None:
                    z = F.lit(None).cast("double")
                elif not sd:
                    z = F.when(x.isNotNull(), F.lit(0.0))
                else:
                    z = (x - F.lit(mean)) / F.lit(sd)
                out.append(z)
            else:
                out.append(c)
        return renamed.select(*out).toDF(*df.columns)


def fit_scaler(df: DataFrame, columns) -> Scaler:
    """Mean and population standard deviation of each column over its non-NULL, non-NaN
    values, all in one aggregate."""
    columns = list(columns)
    renamed, names = positional(df)
    aggs = []
    for i, c in enumerate(columns):
        x = F.when(~is_missing(renamed, names[c]), F.col(names[c]).cast("double"))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = renamed.agg(*aggs).first()
    return Scaler({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)})


def standardize(df: DataFrame, columns) -> DataFrame:
    """Z-score ``columns`` in place, fitted on ``df`` itself."""
    return fit_scaler(df, columns).transform(df)

