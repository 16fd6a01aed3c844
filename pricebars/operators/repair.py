"""Repair of the bar history: faulty or missing raw bars are replaced by sound landed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.functions.columns import normalize_symbol, price_from_double
from pricebars.operators import quality

MAX_SYMBOL_LENGTH = 10
PRICE_LIMIT = 1_000_000
PRICES = ("open", "high", "low", "close")


def _sound(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``sound``: the row breaks none of the row-level checks."""
    return rows.withColumn("sound", F.size(quality.quarantine_columns(as_of)) == 0)


def landed_candidates(landed: DataFrame, as_of: dt.date = quality.DEFAULT_AS_OF) -> DataFrame:
    """Landed rows as typed bars, with ``sound`` false where they may not enter the raw table.

    Beyond the row-level checks, a row must fit the raw table, and its bar's day must have
    been over when it was fetched.
    """
    wide = {c: price_from_double(c) for c in PRICES}
    prices = [F.when(F.abs(p) < PRICE_LIMIT, p).cast("decimal(10,4)").alias(c) for c, p in wide.items()]
    bars = landed.select(
        normalize_symbol("symbol").alias("symbol"), F.col("date").try_cast("date").alias("date"), *prices, F.col("volume").cast("bigint").alias("volume"),
        F.col("fetched_at").try_cast("timestamp_ntz").alias("fetched_at"), "snapshot_date",
    )
    fits = (F.length("symbol") <= MAX_SYMBOL_LENGTH) & F.coalesce(F.to_date("fetched_at") > F.col("date"), F.lit(False))
    return _sound(bars, as_of).withColumn("sound", F.col("sound") & fits)


def merged_by_soundness(raw: DataFrame, landed: DataFrame, as_of: dt.date = quality.DEFAULT_AS_OF) -> DataFrame:
    """One row per (symbol, date) of either table: the raw bar if one is sound, otherwise the
    landed one, and no values where neither has a sound row.

    ``source`` tells where the bar comes from. Of several sound rows, the most recently
    fetched counts, with the ties of the deduplicated raw table and of the merged history.
    Both tables meet in one aggregation, reduced before its shuffle; no join is needed.
    """
    raw_bars = _sound(raw.withColumn("symbol", normalize_symbol("symbol")), as_of)
    order = ["fetched_at", "loaded_at", "snapshot_date", "close", "high", "low", "open", "volume"]
    kept = [
        raw_bars.select("symbol", "date", "sound", F.lit("raw").alias("source"), F.struct(*[F.lit("").alias(c) if c == "snapshot_date" else F.col(c) for c in order]).alias("bar")),
        landed_candidates(landed, as_of).select(
            "symbol", "date", "sound", F.lit("landed").alias("source"),
            F.struct(*[F.lit(None).cast("timestamp_ntz").alias(c) if c == "loaded_at" else F.col(c) for c in order]).alias("bar"),
        ),
    ]
    # "raw" comes after "landed", so the greatest of both is a raw bar if there is one.
    best = kept[0].unionByName(kept[1]).where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).groupBy("symbol", "date").agg(
        F.max(F.when(F.col("sound"), F.struct("source", "bar"))).alias("b")
    )
    return best.select("symbol", "date", *[F.col(f"b.bar.{c}").alias(c) for c in (*PRICES, "volume", "fetched_at")], F.col("b.source").alias("source"))
