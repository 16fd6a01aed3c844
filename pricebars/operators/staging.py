"""Staging: valid raw bars, normalised symbol, calendar parts and intraday change.

The staging model keeps every raw row that has a symbol and a date, a positive
close and a positive volume. Repeated rows are kept (deduplication is a
separate operator, see ``history.dedupe_bars``). It is published as a view, so
it is re-evaluated lazily against the current raw table and Catalyst pushes
its filter into the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.columns import (
    day_of_week,
    normalize_symbol,
    pct_change,
    price_change,
    price_direction,
)
from pricebars.schemas import STAGING_COLUMNS

STAGING_VIEW = "stg_stock_prices"


def valid_bar(raw_symbol="symbol", raw_date="date") -> F.Column:
    """The staging row filter: symbol and date present, close > 0 and volume > 0."""
    return (
        F.col(raw_symbol).isNotNull()
        & F.col(raw_date).isNotNull()
        & (F.col("close") > 0)
        & (F.col("volume") > 0)
    )


def stage_bars(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and enrich raw bars into the 14 staging columns (see ``STAGING_COLUMNS``),
    after any columns to ``keep`` unchanged."""
    price = "decimal(10,4)"
    return raw.where(valid_bar()).select(
        *keep,
        normalize_symbol("symbol").alias("symbol"),
        F.col("date").cast("date").alias("price_date"),
        F.year("date").alias("price_year"),
        F.month("date").alias("price_month"),
        day_of_week("date").alias("day_of_week"),
        F.col("open").cast(price).alias("open"),
        F.col("high").cast(price).alias("high"),
        F.col("low").cast(price).alias("low"),
        F.col("close").cast(price).alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
        price_change("open", "close").alias("price_change"),
        pct_change("open", "close").alias("pct_change"),
        price_direction("open", "close").alias("price_direction"),
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
    ).select(*keep, *STAGING_COLUMNS)


def publish_staging_view(spark: SparkSession, raw_table: str, view: str = STAGING_VIEW) -> DataFrame:
    """Publish the staging model as a view over catalog table (or view) ``raw_table``."""
    staged = stage_bars(spark.table(raw_table))
    staged.createOrReplaceTempView(view)
    return spark.table(view)
