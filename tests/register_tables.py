"""The register's tables as DuckDB views, and rows in a comparable form."""

from __future__ import annotations

import os

import duckdb

from claimlens import schemas


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def duck(sf: str = "0.01", tables=None) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the register's tables as views, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or schemas.TABLES:
        path = os.path.join(tables_dir(sf), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize_value(v):
    import datetime as dt
    import decimal

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return sorted(
        (tuple(normalize_value(r[c]) for c in columns) for r in df.select(*columns).collect()),
        key=repr,
    )


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted(
        (tuple(normalize_value(r[i]) for i in idx) for r in rel.fetchall()),
        key=repr,
    )
