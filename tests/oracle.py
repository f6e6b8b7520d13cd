"""Compare a Spark result with a DuckDB reference query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "inpatient_claims",
    "outpatient_claims",
    "beneficiaries",
    "provider_labels",
    "scoring_providers",
    "diagnosis_codes",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, rel: float = 1e-9, sort: bool = True):
    """Rows of ``spark_df`` equal the rows of ``sql`` as a multiset (columns by name and order)."""
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    if sort:
        got.sort(key=_key)
        expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row {g} != {e}"
