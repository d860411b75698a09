"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from fiberlens.sources.tables import SOURCE_COLUMNS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the SQL result hold the same rows, repeats included."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    if columns is not None:
        assert df.columns == columns, f"columns {df.columns} != {columns}"
    assert df.columns == duck_cols, f"spark columns {df.columns} != sql columns {duck_cols}"
    got = rows_of_spark(df)
    missing = duck - got
    extra = got - duck
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}"
    )


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per source table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_COLUMNS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
