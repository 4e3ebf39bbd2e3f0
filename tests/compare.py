"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

CATALOG_TABLES = ["categories", "companies", "products", "product_metrics", "raw_listings", "crawl_targets"]


def duck(folder: str, sql: str, tables=CATALOG_TABLES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:.4f}") for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when equal as multisets (floats within tolerance), else a message."""
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
    if len(g) != len(w):
        return f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b):
            return f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
