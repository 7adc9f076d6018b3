"""Result comparison helpers: Spark rows against DuckDB rows or plain Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "ratings", "titles", "rating_files", "people", "purchases", "observations",
    "book_lines", "graph_lines", "name_lines",
]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), v) for v in (_norm(x) for x in row))


def _equal(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_equal(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return a is not None and b is not None and decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return _norm(a) == _norm(b)


def assert_same_rows(actual: list, expected: list, ordered: bool = False, tol: float = 1e-9) -> None:
    """Rows equal as a multiset (or as a sequence when ``ordered``), floats within ``tol``."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        assert all(_equal(p, q, tol) for p, q in zip(x, y)), f"row {i}: {x!r} != expected {y!r}"


def watch_plans(monkeypatch, *modules) -> list[tuple[str, str]]:
    """Name and plan of every table that ``modules`` write from now on."""
    plans = []
    for module in modules:
        def watched(df, name, write=module.materialize):
            plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
            return write(df, name)

        monkeypatch.setattr(module, "materialize", watched)
    return plans
