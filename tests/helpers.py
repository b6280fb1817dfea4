"""Comparison helpers shared by the tests."""

import datetime as dt
import decimal
import glob
import os

import duckdb


def normalize(value):
    """A comparable, hashable form of one cell from Spark or DuckDB."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=sort_key)


def duckdb_connection(folder):
    """DuckDB with every table of the archive folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_duckdb(con, sql):
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=sort_key)
