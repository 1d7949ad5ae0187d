"""Compare a Spark DataFrame with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["exchange_ticks", "sample_outcomes", "trade_signals", "model_scores", "trade_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(df, con, sql, columns=None, limit: int = 5) -> str | None:
    """None when the two results are equal as multisets of rows."""
    cols = columns or df.columns
    a = Counter(spark_rows(df, cols))
    b = Counter(duck_rows(con, sql, cols))
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
