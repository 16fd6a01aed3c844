"""Schemas of the inputs, the warehouse tables and the published models."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 4)

# Typed raw table of bars (warehouse form).
RAW_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Landed snapshot records: one JSON object per bar, written by the landing step.
LANDED_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("snapshot_date", T.StringType()),
    ]
)

# The bar history: the latest fetched values of each bar and how often it landed.
BAR_HISTORY = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("versions", T.LongType()),
    ]
)

LANDED_RECORD_COLUMNS = [f.name for f in LANDED_BARS.fields if f.name != "snapshot_date"]

API_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("watch_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("watch_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

STAGING_COLUMNS = [
    "symbol", "price_date", "price_year", "price_month", "day_of_week",
    "open", "high", "low", "close", "volume",
    "price_change", "pct_change", "price_direction", "fetched_at",
]

SUMMARY_COLUMNS = [
    "symbol", "price_date", "price_year", "price_month",
    "open", "high", "low", "close", "volume",
    "price_change", "pct_change", "price_direction",
    "moving_avg_7d", "moving_avg_30d", "week_52_high", "week_52_low",
]

PERFORMANCE_COLUMNS = [
    "symbol", "total_trading_days", "first_date", "last_date",
    "all_time_low", "all_time_high", "avg_close_price", "avg_daily_volume",
    "up_days", "down_days", "flat_days", "win_rate_pct",
]
