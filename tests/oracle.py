"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "retail_raw",
    "distribution_raw",
    "state_codes",
    "product_codes",
    "consumer_prices",
    "state_population",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _parts(row: tuple) -> tuple[tuple, list[float]]:
    """A row's exact values, with a mark in place of each float, and its floats."""
    numbers = [v for v in row if isinstance(v, float) and not math.isnan(v)]
    exact = tuple(
        ("float", str(v) if math.isnan(v) else "") if isinstance(v, float)
        else v.normalize() if isinstance(v, Decimal)
        else v
        for v in row
    )
    return exact, numbers


def assert_same_rows(spark_df, data_dir: str, sql: str, float_places: int = 9) -> None:
    """The same rows in any order, repeats included; floats may differ by one unit of the last place."""
    names, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [_parts(tuple(r)) for r in spark_df.collect()]
    want = [_parts(r) for r in expected]
    g, w = Counter(exact for exact, _ in got), Counter(exact for exact, _ in want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra}"
    order = lambda part: (repr(part[0]), part[1])
    for (exact, a), (_, b) in zip(sorted(got, key=order), sorted(want, key=order)):
        close = [math.isclose(x, y, rel_tol=0, abs_tol=10**-float_places) for x, y in zip(a, b)]
        assert all(close), f"{exact}: {a} is not {b}"
