"""Marts over staged bars: the daily summary with rolling frames and the scorecard.

Both marts read staging. The summary mart uses one window specification
(partition by symbol and segment of its days, order by date and price
tie-breakers) so Spark plans a single sort for all four frames, and no task
holds a whole large symbol. The scorecard is one
``groupBy('symbol')`` with partial aggregation before the shuffle, so a hot
symbol costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricebars.functions.columns import DOWN, FLAT, UP, round_div
from pricebars.operators import segments
from pricebars.schemas import SUMMARY_COLUMNS

# Frame lengths in rows (not days): one trading week, one trading month and
# the 252-row trading year behind the "52 week" high and low.
SHORT_FRAME = 7
LONG_FRAME = 30
YEAR_FRAME = 252

# Rows of one symbol that a task frames at a time.
SEGMENT_ROWS = 1_000_000


def bar_order(date_col: str = "price_date") -> list[Column]:
    """Per-symbol row order: date, then close, high, low ascending, NULLs first.

    Rows tied on all four are interchangeable for every frame computed here.
    """
    return [F.col(c).asc_nulls_first() for c in (date_col, "close", "high", "low")]


def segment_window(keys: tuple[str, ...] = ("symbol",)) -> WindowSpec:
    """A symbol's rows in order, within one segment of its days."""
    return Window.partitionBy(*keys, segments.SEG).orderBy(*bar_order())


def _frames(w, short: int, long: int, year: int) -> list[Column]:
    price = "decimal(10,4)"
    return [
        F.round(F.avg("close").over(w.rowsBetween(-(short - 1), 0)), 4).cast(price).alias("moving_avg_7d"),
        F.round(F.avg("close").over(w.rowsBetween(-(long - 1), 0)), 4).cast(price).alias("moving_avg_30d"),
        F.max("high").over(w.rowsBetween(-(year - 1), 0)).cast(price).alias("week_52_high"),
        F.min("low").over(w.rowsBetween(-(year - 1), 0)).cast(price).alias("week_52_low"),
    ]


def framed_segments(
    staged: DataFrame,
    short: int = SHORT_FRAME,
    long: int = LONG_FRAME,
    year: int = YEAR_FRAME,
    segment_rows: int = SEGMENT_ROWS,
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """The rows of ``with_rolling_frames`` per segment, with the copies carried over from
    earlier segments (``segments.COPY``) still there, for windows that look back further."""
    w = segment_window(keys)
    cut = segments.segmented(staged, keys, "price_date", segment_rows, max(short, long, year))
    row = F.row_number().over(w) + F.min(segments.BEFORE).over(w)
    return cut.select("*", *_frames(w, short, long, year), row.alias("_row"))


def with_rolling_frames(
    staged: DataFrame,
    short: int = SHORT_FRAME,
    long: int = LONG_FRAME,
    year: int = YEAR_FRAME,
    segment_rows: int = SEGMENT_ROWS,
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """Add moving averages of close over ``short``/``long`` rows, the rolling
    high/low over ``year`` rows, and ``_row``, the row's 1-based position in
    its symbol. Each frame ends at the current row; early rows use the shorter
    frame available. Further ``keys`` keep several tables apart, such as one per run date.
    """
    framed = framed_segments(staged, short, long, year, segment_rows, keys)
    return framed.where(~F.col(segments.COPY)).drop(segments.SEG, segments.COPY, segments.BEFORE)


def summary_mart(staged: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """The daily summary mart: staged bars plus the four rolling frames."""
    return with_rolling_frames(staged, segment_rows=segment_rows).select(*SUMMARY_COLUMNS)


def scorecard_with_latest(scorecard: DataFrame, framed: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """The scorecard with the frames of each symbol's last row.

    ``framed`` is a summary with ``_row``, as ``with_rolling_frames`` returns it.
    """
    frames = ["moving_avg_7d", "moving_avg_30d", "week_52_high", "week_52_low"]
    last = framed.groupBy(*keys).agg(F.max_by(F.struct(*frames), "_row").alias("_last"))
    return scorecard.join(last, list(keys)).select(*scorecard.columns, "_last.*")


def direction_counts() -> list[Column]:
    d = F.col("price_direction")
    return [
        F.count_if(d == UP).alias("up_days"),
        F.count_if(d == DOWN).alias("down_days"),
        F.count_if(d == FLAT).alias("flat_days"),
    ]


def win_rate(up: Column, days: Column) -> Column:
    """up / days * 100, exact, half away from zero to 2 places."""
    return round_div(up * F.lit(100), days, 2).cast("decimal(5,2)")


def mean_price(total: Column, n: Column) -> Column:
    """Exact mean of a 4-place price sum, half away from zero to 4 places."""
    return round_div(total, n, 4).cast("decimal(10,4)")


def performance_mart(staged: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """The per-symbol scorecard (or per any ``keys``): counts, span, extremes,
    exact means and win rate."""
    agg = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trading_days"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.min("low").alias("all_time_low"),
        F.max("high").alias("all_time_high"),
        F.sum("close").alias("_close_sum"),
        F.count("close").alias("_close_n"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("_volume_sum"),
        F.count("volume").alias("_volume_n"),
        *direction_counts(),
    )
    return agg.select(
        *keys,
        "total_trading_days",
        "first_date",
        "last_date",
        F.col("all_time_low").cast("decimal(10,4)").alias("all_time_low"),
        F.col("all_time_high").cast("decimal(10,4)").alias("all_time_high"),
        mean_price(F.col("_close_sum"), F.col("_close_n")).alias("avg_close_price"),
        round_div(F.col("_volume_sum"), F.col("_volume_n"), 0).cast("bigint").alias("avg_daily_volume"),
        "up_days",
        "down_days",
        "flat_days",
        win_rate(F.col("up_days"), F.col("total_trading_days")).alias("win_rate_pct"),
    )


def performance_by_avg_close(mart: DataFrame) -> DataFrame:
    """The scorecard sorted as readers expect: avg_close_price descending, then symbol."""
    return mart.orderBy(F.col("avg_close_price").desc_nulls_first(), F.col("symbol").asc_nulls_last())


__all__ = [
    "summary_mart",
    "performance_mart",
    "with_rolling_frames",
    "performance_by_avg_close",
]
