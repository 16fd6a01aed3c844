"""Comparison helpers for tests: run DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
from importlib import resources

import duckdb

TABLES = ("raw_prices", "landed_bars", "api_responses", "watchlist", "run_snapshots")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def sql_text(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:3]
        extra = [r for r in got if r not in set(expected)][:3]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")


def offline_response(symbol: str) -> tuple[int | None, str | None]:
    """A stand-in for the service, made up for the tests; it notes every call in a folder."""
    folder, name = symbol.rsplit("/", 1)
    with open(f"{folder}/{name}.calls", "a") as calls:
        calls.write("x")
    return (None, None) if name == "DOWN" else (200, f'{{"Note": "{name}"}}')
