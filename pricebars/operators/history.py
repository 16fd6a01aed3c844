"""Deduplicated bar history and the per-symbol series built on it.

``dedupe_bars`` reduces raw rows to one per (symbol, date) with a partial
aggregate. After it, a symbol holds at most one row per calendar day, so the
per-symbol ordered computations below (returns, drawdowns, rolling
volatility, volume spikes, EMA, gap filling) work on groups bounded by a
symbol's date span, whatever the raw table's repeats or skew.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebars.functions.columns import normalize_symbol, round_div

BAR_VALUES = ("open", "high", "low", "close", "volume", "fetched_at", "loaded_at")


def units(price: F.Column) -> F.Column:
    """A 4-place decimal price as an integer count of 0.0001 units."""
    return (price * F.lit(10000)).cast("decimal(38,0)")


def dedupe_bars(raw: DataFrame) -> DataFrame:
    """One row per (normalised symbol, date): the latest fetched version.

    Versions are ranked by fetched_at, then loaded_at, close, high, low,
    open, volume, all descending with NULLs lowest; exact repeats collapse.
    """
    keyed = raw.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select(
        normalize_symbol("symbol").alias("symbol"),
        F.col("date").cast("date").alias("date"),
        F.struct("fetched_at", "loaded_at", "close", "high", "low", "open", "volume").alias("v"),
    )
    best = keyed.groupBy("symbol", "date").agg(F.max("v").alias("v"))
    return best.select(
        "symbol", "date", "v.open", "v.high", "v.low", "v.close", "v.volume", "v.fetched_at", "v.loaded_at"
    )


def _by_date():
    return Window.partitionBy("symbol").orderBy("date")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns of deduplicated bars with close > 0.

    daily_return = close / previous close - 1, exact, half away from zero to 8 places.
    """
    w = _by_date()
    kept = bars.where(F.col("close") > 0).select("symbol", "date", "close")
    lagged = kept.select(
        "symbol",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        "close",
        F.lag("close").over(w).alias("prev_close"),
    ).where(F.col("prev_close").isNotNull())
    ret = round_div(units(F.col("close") - F.col("prev_close")), units(F.col("prev_close")), 8)
    return lagged.select(
        "symbol", "date", "prev_date", "close", ret.cast("decimal(20,8)").alias("daily_return")
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Each symbol's worst fall from its running peak close, with peak and trough dates.

    The drawdown 1 - close / peak is compared at 26 decimal places, enough to
    tell any two distinct ratios of 4-place prices apart, then rounded to 6.
    """
    w = _by_date().rowsBetween(Window.unboundedPreceding, 0)
    kept = bars.where(F.col("close") > 0).select("symbol", "date", "close")
    # max(struct(close, -day)) keeps the running peak and the earliest date it was reached.
    peak = F.max(F.struct(F.col("close"), (-F.unix_date("date")).alias("neg_day"))).over(w)
    with_peak = kept.select("symbol", "date", "close", peak.alias("peak"))
    fall = units(F.col("peak.close") - F.col("close")).cast("decimal(12,0)")
    dd = fall / units(F.col("peak.close")).cast("decimal(25,0)")
    scored = with_peak.select(
        "symbol",
        F.struct(
            dd.alias("dd"),
            (-F.unix_date("date")).alias("neg_day"),
            F.date_from_unix_date(-F.col("peak.neg_day")).alias("peak_date"),
            F.col("date").alias("trough_date"),
        ).alias("s"),
    )
    worst = scored.groupBy("symbol").agg(F.max("s").alias("s"))
    return worst.select(
        "symbol",
        F.round(F.col("s.dd"), 6).cast("decimal(10,6)").alias("max_drawdown"),
        F.col("s.peak_date").alias("peak_date"),
        F.col("s.trough_date").alias("trough_date"),
    )


def rolling_volatility(returns: DataFrame, n: int = 30) -> DataFrame:
    """Sample standard deviation of the last ``n`` daily returns, once ``n`` exist."""
    w = _by_date().rowsBetween(-(n - 1), 0)
    r = F.col("daily_return").cast("double")
    out = returns.select(
        "symbol",
        "date",
        F.stddev_samp(r).over(w).alias("volatility_30"),
        F.count(r).over(w).alias("_n"),
    )
    return out.where(F.col("_n") == n).select("symbol", "date", "volatility_30")


def volume_spikes(bars: DataFrame, n: int = 30, factor: int = 3) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the mean of the previous ``n`` volumes.

    The test volume * n > factor * sum is done in integers, so it is exact.
    """
    w = _by_date().rowsBetween(-n, -1)
    kept = bars.where(F.col("volume").isNotNull()).select("symbol", "date", "volume")
    v = F.col("volume").cast("decimal(38,0)")
    framed = kept.select(
        "symbol",
        "date",
        "volume",
        F.sum(v).over(w).alias("_sum"),
        F.count("volume").over(w).alias("_n"),
    )
    spikes = framed.where((F.col("_n") == n) & (v * F.lit(n) > F.col("_sum") * F.lit(factor)))
    return spikes.select(
        "symbol",
        "date",
        "volume",
        round_div(F.col("_sum"), F.lit(n), 2).cast("decimal(22,2)").alias("avg_volume_30"),
        round_div(v * F.lit(n), F.col("_sum"), 4).cast("decimal(24,4)").alias("ratio"),
    )


EMA_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DecimalType(10, 4)),
        T.StructField("ema_20", T.DoubleType()),
    ]
)


def _ema_group(alpha: float):
    def ema(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        values = pdf["close"].astype("float64")
        pdf["ema_20"] = values.ewm(alpha=alpha, adjust=False).mean()
        return pdf[["symbol", "date", "close", "ema_20"]]

    return ema


def ema_close(bars: DataFrame, span: int = 20) -> DataFrame:
    """Recursive EMA of close per symbol: first value is the close, then
    ema = alpha * close + (1 - alpha) * previous ema, alpha = 2 / (span + 1).

    The recursion is sequential, so each symbol's deduplicated history (one
    row per day) runs through pandas' ``ewm`` in an Arrow-batched group task.
    """
    alpha = 2.0 / (span + 1)
    kept = bars.where(F.col("close") > 0).select("symbol", "date", "close")
    return kept.groupBy("symbol").applyInPandas(_ema_group(alpha), EMA_SCHEMA)


def weekday_calendar(spans: DataFrame, start: str, stop: str, inclusive: bool) -> DataFrame:
    """(symbol, date) for every Monday-Friday date of each symbol's span.

    ``spans`` holds one row per symbol with columns ``start`` and ``stop``;
    with ``inclusive=False`` both ends are left out.
    """
    lo = F.col(start) if inclusive else F.date_add(F.col(start), 1)
    hi = F.col(stop) if inclusive else F.date_sub(F.col(stop), 1)
    days = spans.where(lo <= hi).select("symbol", F.explode(F.sequence(lo, hi)).alias("date"))
    return days.where(~F.dayofweek("date").isin(1, 7))


def missing_weekdays(staged: DataFrame) -> DataFrame:
    """Weekdays strictly inside each symbol's first..last staged date with no staged row."""
    spans = staged.groupBy("symbol").agg(F.min("price_date").alias("first"), F.max("price_date").alias("last"))
    calendar = weekday_calendar(spans, "first", "last", inclusive=False)
    present = staged.select("symbol", F.col("price_date").alias("date")).distinct()
    return calendar.join(present, ["symbol", "date"], "left_anti").select(
        "symbol", F.col("date").alias("missing_date")
    )


def fill_missing_weekdays(bars: DataFrame) -> DataFrame:
    """A gap-free weekday close series per symbol, carrying the last close forward."""
    kept = bars.where(F.col("close") > 0).select("symbol", "date", "close")
    # Each close stands until the day before the next one; weekend bars (if any) still
    # feed the following weekdays. The days in between are made after the sort, not joined.
    until = F.greatest(F.date_sub(F.lead("date").over(_by_date()), 1), "date")
    days = kept.select("symbol", F.col("date").alias("_from"), "close", until.alias("_until")).select(
        "symbol", F.explode(F.sequence("_from", "_until")).alias("date"), "close", "_from"
    )
    return days.where(~F.dayofweek("date").isin(1, 7)).select(
        "symbol", "date", "close", (F.col("date") != F.col("_from")).alias("filled")
    )
