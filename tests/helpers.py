"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

TABLES = [
    "price_changes",
    "price_history",
    "price_probes",
    "keyed_rows",
    "key_requests",
    "workbooks",
    "catalog_files",
]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_bag(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"bags differ: {len(actual)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}"
        )
