"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

LEDGER_TABLES = ("ledger_raw", "ledger_text", "ledger_delta", "ledger_feed")


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    if v is None:
        return ("n",)
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        t = _norm(v)
        if t[0] == "f":
            out.append(("f", round(t[1], 6)))
        elif t[0] == "d":
            out.append(("f", round(float(t[1]), 6)))
        elif t[0] == "i":
            out.append(("f", float(t[1])))
        else:
            out.append(t)
    return tuple((a, str(b) if len(x) > 1 else "") for x in out for a, *b in [x])


def _same(a, b, rel=1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" or nb[0] == "n":
        return na[0] == nb[0]
    if na[0] in ("f", "d", "i") and nb[0] in ("f", "d", "i"):
        if na[0] == "f" or nb[0] == "f":
            x, y = float(na[1]), float(nb[1])
            return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
        return Decimal(na[1]) == Decimal(nb[1])
    return na == nb


def compare_rows(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two row lists, ignoring order; empty when they match."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in ref_rows), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n   ref {rb}")
            if len(problems) >= limit:
                break
    return problems
