"""Compare a Spark result with the rows of a reference SQL statement.

Rows are compared as a multiset: both sides are sorted on a key made of the
exact columns and the floating columns rounded to a few places, then compared
column by column with a small tolerance for floating values.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from adledger.plans import reference_sql
from adledger.schemas import ALL_TABLES

FLOAT_TOLERANCE = 1e-6


def duckdb_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in ALL_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    rel = con.sql(reference_sql.statement(name))
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_tuple") and not isinstance(v, float):  # Decimal
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "" if math.isnan(v) else f"{round(v, 3):.3f}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=FLOAT_TOLERANCE, abs_tol=FLOAT_TOLERANCE)
    return a == b


def compare(spark_df, tables_dir: str, name: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the reference rows (empty when equal)."""
    ref_cols, ref_rows = duckdb_rows(tables_dir, name)
    problems = []
    if list(spark_df.columns) != list(ref_cols):
        problems.append(f"columns differ: {spark_df.columns} vs {ref_cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in ref_rows]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"row differs: {g} vs {w}")
            if len(problems) > 5:
                break
    return problems
