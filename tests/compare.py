"""Comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["meter_txns", "meter_files", "clean_txns", "clean_files", "report_pointers"]


def canon(v):
    """A comparable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def canon_rows(rows, columns, drop=()):
    keep = [i for i, c in enumerate(columns) if c not in drop]
    return [tuple(canon(r[i]) for i in keep) for r in rows]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, data_dir: str, sql: str, ordered: bool = False, drop=()):
    """Spark DataFrame and reference SQL agree on columns and rows (as multisets)."""
    ref_cols, ref = duckdb_rows(data_dir, sql)
    cols = df.columns
    assert [c for c in cols if c not in drop] == [c for c in ref_cols if c not in drop], (cols, ref_cols)
    got = canon_rows(df.collect(), cols, drop)
    want = canon_rows(ref, ref_cols, drop)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"


def sort_rows(rows):
    """Rows as tuples in a stable order, NULLs allowed."""
    return sorted((tuple(r) for r in rows), key=_key)
