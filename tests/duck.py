"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_rows, duck_rows, columns):
    """Multiset equality after normalising numbers, decimals and times."""
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, w in zip(columns, x, y):
            if u == w:
                continue
            if isinstance(u, float) and isinstance(w, float) and math.isclose(u, w, rel_tol=1e-6, abs_tol=1e-6):
                continue
            return False, f"row {i} column {c}: {u!r} vs {w!r}\n  spark {x}\n  duck  {y}"
    return True, f"{len(a)} rows"


def compare(df, folder: str, sql: str):
    got = df.collect()
    res = duck(folder).execute(sql)
    dcols = [d[0].lower() for d in res.description]
    if dcols != [c.lower() for c in df.columns]:
        return False, f"columns {df.columns} vs {dcols}"
    return same_rows(got, res.fetchall(), df.columns)
