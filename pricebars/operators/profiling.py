"""Profiles of the raw table: duplicate keys, symbol spellings, column statistics,
symbols nobody asked for and how late bars arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.columns import normalize_symbol
from pricebars.schemas import RAW_BARS


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    """(symbol, date) keys with two or more raw rows, and how many value variants they hold.

    Grouping by the key plus the five values first turns the distinct count of
    variants into a plain count, with NULLs comparing equal.
    """
    keyed = raw.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).withColumn(
        "symbol", normalize_symbol("symbol")
    )
    per_variant = keyed.groupBy("symbol", "date", "open", "high", "low", "close", "volume").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    per_key = per_variant.groupBy("symbol", "date").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        "symbol", "date", F.col("copies").cast("bigint").alias("copies"), "variants", "first_fetched", "last_fetched"
    )


def symbol_normalization_conflicts(raw: DataFrame) -> DataFrame:
    """Raw spellings that share a normalised code with another spelling."""
    spellings = raw.where(F.col("symbol").isNotNull()).groupBy(F.col("symbol").alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    coded = spellings.withColumn("code", normalize_symbol("spelling"))
    counted = coded.withColumn("_spellings", F.count(F.lit(1)).over(Window.partitionBy("code")))
    return counted.where(F.col("_spellings") >= 2).select("code", "spelling", "rows")


def _text(col: str, dtype) -> F.Column:
    c = F.col(col)
    name = dtype.simpleString()
    if name == "timestamp_ntz" or name == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if name == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_columns(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and min/max (as text) per column.

    Minimum and maximum are taken in the column's own type (dates, numbers,
    strings by code point) and only then written as text. Distinct counts
    come from one unpivoted (column, value-as-text) stream grouped twice --
    text is a one-to-one image of each column's values -- which avoids one
    row-multiplying expand per distinct aggregate.
    """
    cols = columns or [f.name for f in RAW_BARS.fields]
    types = {f.name: f.dataType for f in raw.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = raw.agg(*aggs)
    stats = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        F.col(f"{c}__nulls").alias("nulls"),
                        _text(f"{c}__min", types[c]).alias("min_value"),
                        _text(f"{c}__max", types[c]).alias("max_value"),
                    )
                    for c in cols
                ]
            )
        )
    )
    cells = raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    distinct = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    out = stats.join(distinct, "column_name", "left")
    return out.select(
        "column_name", "rows", "nulls",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value",
    )


def unknown_symbols(raw: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Normalised raw symbols that no watchlist entry (active or not) asks for."""
    per_symbol = raw.where(F.col("symbol").isNotNull()).groupBy(normalize_symbol("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    wanted = watchlist.select(normalize_symbol("symbol").alias("symbol")).distinct()
    return per_symbol.join(wanted, "symbol", "left_anti")


def landing_lag_by_symbol(raw: DataFrame, late_after_days: int = 5) -> DataFrame:
    """Per stored symbol: rows, rows fetched more than ``late_after_days`` after their
    date, the largest lag in days and the first fetch time."""
    rows = raw.where(F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("fetched_at").isNotNull())
    lag = F.datediff(F.to_date("fetched_at"), F.col("date"))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.min("fetched_at").alias("first_fetched"),
    )
