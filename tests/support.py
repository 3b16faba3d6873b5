"""Test tables, and comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pytest

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = ["channels", "search_pages", "stat_responses", "video_records", "landed_files",
          "video_snapshot", "events"]


def data_dir(name: str) -> str:
    """The folder of test tables called ``name``; skips the test where it is missing."""
    path = os.path.join(DATA_DIR, name)
    if not os.path.isdir(path):
        pytest.skip(f"test data folder {name} is not available")
    return path


def normalize(value):
    """A hashable, engine-neutral form of one value (UTC timestamps, 10-digit floats)."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return normalize(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def multiset(rows) -> list:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def counted(df):
    """``df``, and an accumulator of how many of its rows are read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list]:
    result = duckdb_for(folder).execute(sql)
    return [c[0] for c in result.description], multiset(result.fetchall())


def assert_same_rows(df, folder: str, sql: str) -> None:
    columns, expected = duckdb_rows(folder, sql)
    actual = multiset(df.collect())
    assert df.columns == columns
    if actual != expected:
        only_spark = [r for r in actual if r not in expected][:3]
        only_duck = [r for r in expected if r not in actual][:3]
        raise AssertionError(f"{len(actual)} vs {len(expected)} rows; "
                             f"only in Spark {only_spark}; only in DuckDB {only_duck}")
