"""Helpers that compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import math
import os
import pathlib
from decimal import Decimal

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(pathlib.Path(base_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_df, con, sql, digits=6):
    got = rows_of_spark(spark_df, digits)
    want = rows_of_sql(con, sql, digits)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set]
        extra = [r for r in got if r not in want_set]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing[:5]}; extra {extra[:5]}")
