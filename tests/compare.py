"""Comparison of Spark results with DuckDB reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TRACKER_TABLES = ["offers", "memberships", "publisher_links", "click_counts", "conversions",
                  "click_log", "postbacks", "click_arrivals", "refresh_runs"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TRACKER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, ref_rows, columns=None):
    """Multiset equality with a float tolerance; raises with the first difference."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != reference {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"width {len(ra)} != {len(rb)}"
        for i, (x, y) in enumerate(zip(ra, rb)):
            name = columns[i] if columns else i
            assert same_value(x, y), f"column {name}: {ra} != reference {rb}"


def check_against_sql(df, sql: str, base_dir: str):
    """Run ``sql`` in DuckDB over ``base_dir`` and compare with ``df``."""
    ref = duck(base_dir).execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert df.columns == ref_cols, f"columns {df.columns} != reference {ref_cols}"
    assert_same_rows(df.collect(), ref_rows, df.columns)
