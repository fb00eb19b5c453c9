"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

FEED_TABLES = ("activity", "archive_lines", "reissued_lines", "ingest_ledger", "scan_manifest")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_rows_equal(got: list[tuple], want: list[tuple], rel: float = 1e-9, ordered: bool = False) -> None:
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}\nfirst got: {got[:5]}\nfirst want: {want[:5]}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"row {i} col {j}: {g} != {w}"
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), f"row {i} col {j}: {g} != {w}"
            else:
                assert a == b, f"row {i} col {j}: {g} != {w}"


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(sql: str, tables: str) -> list[tuple]:
    con = duck(tables)
    try:
        return rows_of(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_matches_sql(df, sql: str, tables: str, ordered: bool = False, rel: float = 1e-9) -> None:
    assert_rows_equal(spark_rows(df), duck_rows(sql, tables), rel=rel, ordered=ordered)
