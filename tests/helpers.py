"""Result comparison between Spark jobs and DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["patients", "admissions", "diagnoses_icd", "omr", "prescriptions", "icd_crosswalk", "synthetic_visits"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timedelta):
        return v.value // 1000
    if hasattr(v, "total_seconds") and not hasattr(v, "isoformat"):
        return int(round(v.total_seconds() * 1_000_000))
    if hasattr(v, "isoformat"):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records) -> list:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list]:
    pdf = duck(data_dir, sql)
    return list(pdf.columns), rows_of(pdf.itertuples(index=False, name=None))


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols_s, got = spark_rows(spark_df)
    cols_d, exp = duck_rows(data_dir, sql)
    assert cols_s == cols_d
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert abs(a - b) <= rel * max(1.0, abs(b)) + 1e-9, (g, e)
            else:
                assert a == b, (g, e)
