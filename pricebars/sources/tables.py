"""Readers for the input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_PRICES = "raw_prices"
LANDED_BARS = "landed_bars"
API_RESPONSES = "api_responses"
WATCHLIST = "watchlist"
RUN_SNAPSHOTS = "run_snapshots"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    The scan is lazy: Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def raw_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_PRICES)


def landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_BARS)


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, API_RESPONSES)


def run_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RUN_SNAPSHOTS)


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WATCHLIST)
