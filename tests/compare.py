"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
from pyspark.sql import DataFrame

TABLES = ("trade_lines", "trade_records", "trade_files", "report_targets", "report_trends")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(value):
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _split(row):
    exact = tuple(
        "NaN" if isinstance(v, float) and math.isnan(v) else (_plain(v) if not isinstance(v, float) else None)
        for v in row
    )
    floats = tuple(v for v in row if isinstance(v, float) and not math.isnan(v))
    return exact, floats


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return len(a) == len(b) and all(
        x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b)
    )


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats within ``rel``), else a message."""
    groups: dict[tuple, list[list[tuple]]] = defaultdict(lambda: [[], []])
    for side, rows in ((0, left), (1, right)):
        for row in rows:
            exact, floats = _split(row)
            groups[exact][side].append(floats)
    problems = []
    for exact, (a, b) in groups.items():
        if len(a) != len(b):
            problems.append((exact, len(a), len(b)))
            continue
        for x, y in zip(sorted(a), sorted(b)):
            if not _close(x, y, rel):
                problems.append((exact, x, y))
                break
        if len(problems) > 10:
            break
    return None if not problems else f"rows differ (key, spark, duckdb): {problems[:10]}"


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Spark and DuckDB give the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    problem = same_rows(s_rows, d_rows, rel)
    assert problem is None, problem
    return len(s_rows)
