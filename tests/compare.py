"""Comparing a Spark result with rows computed another way (DuckDB, brute force)."""

from __future__ import annotations

import math
import os
from collections import Counter

RAW_TABLES = [
    "search_messages", "registration_messages", "yelp_responses", "yelp_details",
    "foursquare_responses", "foursquare_photos", "city_listings", "review_corpus", "review_requests",
]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the raw tables of ``root`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(r[c] for c in columns))
    return out


def assert_same_multiset(got: list[tuple], want: list[tuple], digits: int = 9) -> None:
    g = Counter(tuple(_norm(v, digits) for v in row) for row in got)
    w = Counter(tuple(_norm(v, digits) for v in row) for row in want)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
