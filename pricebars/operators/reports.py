"""Reports over staged bars and the scorecard: calendar and weekday scorecards,
exchange roll-ups, rankings, top-k lists, market breadth and latest bars.

Aggregations group first and join or rank only the small aggregated result,
so no report moves raw rows more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.columns import normalize_symbol, round_div
from pricebars.operators.marts import direction_counts, performance_mart, win_rate


def monthly_performance(staged: DataFrame) -> DataFrame:
    """The scorecard per (symbol, calendar year, month)."""
    card = performance_mart(staged, keys=("symbol", "price_year", "price_month"))
    return card.select(
        "symbol",
        "price_year",
        "price_month",
        F.col("total_trading_days").alias("trading_days"),
        "first_date",
        "last_date",
        F.col("all_time_low").alias("month_low"),
        F.col("all_time_high").alias("month_high"),
        "avg_close_price",
        "up_days",
        "down_days",
        "flat_days",
        "win_rate_pct",
    )


def weekday_direction_counts(staged: DataFrame) -> DataFrame:
    """Up, down and flat days and win rate per (symbol, weekday)."""
    agg = staged.groupBy("symbol", "day_of_week").agg(F.count(F.lit(1)).alias("days"), *direction_counts())
    return agg.select(
        "symbol", "day_of_week", "days", "up_days", "down_days", "flat_days",
        win_rate(F.col("up_days"), F.col("days")).alias("win_rate_pct"),
    )


def symbol_exchange(watchlist: DataFrame) -> DataFrame:
    """(symbol, exchange): each normalised watchlist symbol's least non-null exchange."""
    return watchlist.groupBy(normalize_symbol("symbol").alias("symbol")).agg(
        F.min("exchange").alias("exchange")
    )


def performance_by_exchange(staged: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Direction counts and win rate rolled up symbol -> exchange -> total.

    Staged rows are first reduced to one row per symbol; only that small
    result is joined to the watchlist and rolled up.
    """
    per_symbol = staged.groupBy("symbol").agg(F.count(F.lit(1)).alias("days"), *direction_counts())
    joined = per_symbol.join(symbol_exchange(watchlist), "symbol", "left")
    rolled = joined.rollup("exchange", "symbol").agg(
        F.sum("days").alias("days"),
        F.sum("up_days").alias("up_days"),
        F.sum("down_days").alias("down_days"),
        F.sum("flat_days").alias("flat_days"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "symbol").when(F.col("_gid") == 1, "exchange").otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "exchange",
        "symbol",
        F.col("days").cast("bigint").alias("days"),
        F.col("up_days").cast("bigint").alias("up_days"),
        F.col("down_days").cast("bigint").alias("down_days"),
        F.col("flat_days").cast("bigint").alias("flat_days"),
        win_rate(F.col("up_days"), F.col("days")).alias("win_rate_pct"),
    )


def _numbered(top: DataFrame, order: list, name: str) -> DataFrame:
    """Number the rows of an already limited result 1..k in ``order``."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_win_rate_symbols(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the highest win rate (ties: more days, then symbol).

    ``orderBy().limit(k)`` plans a per-partition top-k and a k-row merge.
    """
    order = [
        F.col("win_rate_pct").desc_nulls_last(),
        F.col("total_trading_days").desc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
    ]
    top = scorecard.orderBy(*order).limit(k)
    return _numbered(top, order, "rank").select(
        "rank", "symbol", "win_rate_pct", "total_trading_days", "up_days"
    )


def largest_intraday_moves(staged: DataFrame, k: int = 100) -> DataFrame:
    """The k staged bars with the largest |pct_change| (ties by symbol, date, prices)."""
    order = [
        F.abs("pct_change").desc(),
        F.col("symbol").asc_nulls_first(),
        F.col("price_date").asc_nulls_first(),
        F.col("close").asc_nulls_first(),
        F.col("high").asc_nulls_first(),
        F.col("low").asc_nulls_first(),
        F.col("open").asc_nulls_first(),
    ]
    top = staged.where(F.col("pct_change").isNotNull()).orderBy(*order).limit(k)
    return _numbered(top, order, "rank").select(
        "rank", "symbol", "price_date", "open", "close", "pct_change"
    )


def rank_symbols_by_avg_close(scorecard: DataFrame) -> DataFrame:
    """Every scorecard symbol with its 1-based position by avg_close_price desc, symbol.

    The scorecard holds one row per symbol, so the global numbering sorts a
    table bounded by the number of instruments, not by bars.
    """
    order = [F.col("avg_close_price").desc_nulls_last(), F.col("symbol").asc_nulls_last()]
    return scorecard.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "symbol",
        "avg_close_price",
    )


def market_breadth_daily(staged: DataFrame) -> DataFrame:
    """Per date: distinct symbols, up/down/flat rows, total volume, advance ratio.

    Two levels (date and symbol, then date) replace a distinct count.
    """
    d = F.col("price_direction")
    per_symbol = staged.groupBy("price_date", "symbol").agg(
        F.count_if(d == "UP").alias("up"),
        F.count_if(d == "DOWN").alias("down"),
        F.count_if(d == "FLAT").alias("flat"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("volume"),
    )
    per_date = per_symbol.groupBy("price_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
        F.sum("flat").alias("flat"),
        F.sum("volume").alias("total_volume"),
    )
    return per_date.select(
        "price_date",
        "symbols",
        F.col("up").cast("bigint").alias("up"),
        F.col("down").cast("bigint").alias("down"),
        F.col("flat").cast("bigint").alias("flat"),
        F.col("total_volume").cast("decimal(38,0)").alias("total_volume"),
        round_div(F.col("up"), F.col("up") + F.col("down"), 4).cast("decimal(6,4)").alias("advance_ratio"),
    )


def latest_bar_per_symbol(staged: DataFrame) -> DataFrame:
    """Each symbol's latest staged bar (ties: latest fetch, then greatest prices).

    ``max(struct(...))`` orders by the struct's fields with NULLs lowest and is
    an ordinary partial aggregate, so a hot symbol is pre-reduced per task.
    """
    latest = staged.groupBy("symbol").agg(
        F.max(
            F.struct(
                "price_date", "fetched_at", "close", "high", "low", "open", "volume", "price_direction"
            )
        ).alias("b")
    )
    return latest.select(
        "symbol", "b.price_date", "b.open", "b.high", "b.low", "b.close", "b.volume", "b.price_direction"
    )
