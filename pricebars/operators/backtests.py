"""Backtests over sound bars: holding by moving averages, and holding the strongest symbols."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.columns import round_div
from pricebars.operators import quality
from pricebars.operators.history import dedupe_bars, units

SHORT, LONG = 7, 30


def sound_bars(raw: DataFrame, as_of: dt.date = quality.DEFAULT_AS_OF) -> DataFrame:
    """The deduplicated bars that break no row-level check."""
    return quality.split_bad_bars(dedupe_bars(raw), as_of)[0]


def moving_average_holding(bars: DataFrame) -> DataFrame:
    """Per symbol, the growth from holding it only while its 7-bar average of close is above
    its 30-bar average, beside that from holding it throughout.

    Steps lead from bar to bar, from the 30th on; the averages at a step's first bar decide.
    Symbols with fewer than 31 bars are left out. Windows run over a symbol's bars, one per day.
    """
    days = Window.partitionBy("symbol").orderBy("date")

    def mean(n: int):
        return round_div(F.sum(units(F.col("close"))).over(days.rowsBetween(1 - n, 0)), F.lit(n))

    framed = bars.select(
        "symbol", "date", "close", F.row_number().over(days).alias("nth"), (mean(SHORT) > mean(LONG)).alias("held"),
        F.lead("date").over(days).alias("next_date"), F.lead("close").over(days).alias("next_close"),
    )
    steps = framed.where((F.col("nth") >= LONG) & F.col("next_date").isNotNull())
    steps = steps.withColumn("starts", F.col("held") & ~F.coalesce(F.lag("held").over(days), F.lit(False)))
    growth = F.col("next_close").cast("double") / F.col("close").cast("double")
    return steps.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("next_date").alias("last_date"), F.count(F.lit(1)).alias("steps"),
        F.count_if("held").alias("held_steps"), F.count_if("starts").alias("trades"),
        F.product(F.when(F.col("held"), growth).otherwise(1.0)).alias("strategy_growth"),
        (F.max_by("next_close", "date").cast("double") / F.min_by("close", "date").cast("double")).alias("hold_growth"),
    )


def momentum_portfolio(bars: DataFrame, share: int = 10) -> DataFrame:
    """Per month, the next month's mean return of the symbols that rose most over the past
    year (one in ``share`` of them, rounded up), beside that of all with a year's history.

    Bars are reduced to one month-end close per symbol and month before anything is joined
    or ranked, so a month's ranking reads one row per symbol.
    """
    month = F.trunc("date", "month").alias("month")
    ends = bars.groupBy("symbol", month).agg(F.max_by("close", "date").alias("close"))
    months = Window.partitionBy("symbol").orderBy(F.year("month") * 12 + F.month("month"))
    # Frames of one month's width find the month 12 before and the next one, if the symbol has them.
    paired = ends.select(
        "symbol", "month", "close", F.first("close").over(months.rangeBetween(-12, -12)).alias("before"), F.first("close").over(months.rangeBetween(1, 1)).alias("after")
    ).where(F.col("before").isNotNull())
    momentum = round_div(units(F.col("close")), units(F.col("before")), 8)
    ranked = paired.withColumn("momentum", momentum).select(
        "month", (F.coalesce(F.col("after").cast("double") / F.col("close").cast("double"), F.lit(1.0)) - 1).alias("gain"),
        F.row_number().over(Window.partitionBy("month").orderBy(F.col("momentum").desc(), "symbol")).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("month")).alias("candidates"),
    )
    wins = F.col("rank") <= F.ceil(F.col("candidates") / share)
    monthly = ranked.groupBy("month").agg(
        F.max("candidates").alias("candidates"), F.count_if(wins).alias("winners"),
        F.avg(F.when(wins, F.col("gain"))).alias("winners_return"), F.avg("gain").alias("market_return"),
    )
    last = bars.agg(F.trunc(F.max("date"), "month").alias("_last"))
    kept = monthly.join(F.broadcast(last), F.col("month") < F.col("_last")).drop("_last")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return kept.select("*", *[F.product(1 + F.col(f"{side}_return")).over(so_far).alias(f"{side}_growth") for side in ("winners", "market")])
