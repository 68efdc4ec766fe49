"""Compare a Spark result with a DuckDB result as multisets of rows, with numeric tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("companies", "currencies", "fx_rates", "accounts", "ledger_totals", "partners", "doc_headers", "doc_lines",
          "po_lines", "po_history", "change_log", "payment_runs", "sales_items", "users", "roles", "transactions")


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 2):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split(row):
    key = tuple(v for v in row if not isinstance(v, float))
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def _close(a, b, tol):
    return len(a) == len(b) and all(abs(x - y) <= tol for x, y in zip(a, b))


def diff(spark_df, root: str, sql: str, places: int = 2, show: int = 5, tol: float = 0.011) -> str | None:
    """None when equal as multisets (by column name), else a short description.

    Rows are matched on their non-numeric values; numbers must agree within ``tol`` (a
    cent, so rounding at a half-cent boundary in either engine does not count).
    """
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(root, sql)
    if sorted(s_cols) != sorted(d_cols):
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    idx = [d_cols.index(c) for c in s_cols]
    a = Counter(tuple(norm(v, places) for v in r) for r in s_rows)
    b = Counter(tuple(norm(r[i], places) for i in idx) for r in d_rows)
    if a == b:
        return None
    left = list((a - b).elements())
    right = list((b - a).elements())
    groups: dict = {}
    for r in right:
        k, n = _split(r)
        groups.setdefault(k, []).append(n)
    unmatched = []
    for r in left:
        k, n = _split(r)
        cands = groups.get(k, [])
        hit = next((i for i, m in enumerate(cands) if _close(n, m, tol)), None)
        if hit is None:
            unmatched.append(r)
        else:
            cands.pop(hit)
    rest = [(k, n) for k, ns in groups.items() for n in ns]
    if not unmatched and not rest:
        return None
    return (f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; {len(unmatched)} only in spark, "
            f"{len(rest)} only in duckdb\n  cols {s_cols}\n  spark: {unmatched[:show]}\n  duckdb: {rest[:show]}")
