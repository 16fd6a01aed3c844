"""Column expressions for bars: symbols, calendar parts, changes and exact rounding.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Money stays in decimals; rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of a bar's intraday direction.
UP, DOWN, FLAT = "UP", "DOWN", "FLAT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c: Column | str) -> Column:
    """Trim spaces (U+0020 only) at both ends and upper-case; tabs and NBSP stay."""
    return F.upper(F.trim(_col(c)))


def day_of_week(c: Column | str) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def price_change(open_: Column | str, close: Column | str) -> Column:
    """Intraday change close - open, exact, 4 places."""
    return F.round(_col(close) - _col(open_), 4).cast("decimal(11,4)")


def pct_change(open_: Column | str, close: Column | str) -> Column:
    """Intraday percent change (close - open) / open * 100, 2 places, half away from zero.

    An open of zero is an error whatever the session's ANSI setting: the bar
    cannot have a percent change, and silently producing NULL would hide it.
    """
    o, c = _col(open_), _col(close)
    pct = F.round((c - o) / o * F.lit(100), 2)
    return (
        F.when(o == 0, F.raise_error(F.lit("pct_change: open is 0, cannot divide")))
        .otherwise(pct)
        .cast("decimal(18,2)")
    )


def price_direction(open_: Column | str, close: Column | str) -> Column:
    """UP when close > open, DOWN when lower, else FLAT (also with a NULL open)."""
    o, c = _col(open_), _col(close)
    return F.when(c > o, F.lit(UP)).when(c < o, F.lit(DOWN)).otherwise(F.lit(FLAT))


def violates(predicate: Column) -> Column:
    """True when a row fails a check; a NULL operand counts as a failure."""
    return ~F.coalesce(predicate, F.lit(False))


def round_div(numerator: Column, denominator: Column, scale: int = 0) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places, exactly.

    Works in integers: with a = numerator * 10^scale and b = denominator, the
    result is sign(a) * ((2|a| + b) div 2b) / 10^scale. No intermediate decimal
    division is rounded, so no value can be pushed across a half boundary
    however large the group is. NULL when the denominator is 0 or NULL.
    """
    a = (numerator * F.lit(10**scale)) if scale else numerator
    a = a.cast("decimal(38,0)")
    b = F.when(denominator != 0, denominator).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(a) * F.lit(2) + b, b * F.lit(2))
    signed = F.when(a < 0, -q).otherwise(q).cast("decimal(38,0)")
    if scale:
        # decimal(28,0) / decimal(10,0) keeps 10 fractional digits; a wider
        # numerator would make Spark cut the result scale to 6.
        shifted = signed.cast("decimal(28,0)") / F.lit(10**scale).cast("decimal(10,0)")
        return shifted.cast(f"decimal(38,{scale})")
    return signed


def price_from_double(c: Column | str) -> Column:
    """A landed double as a decimal(38,4) price, rounded half away from zero at 4 places
    from the double's shortest decimal form.

    Fifteen significant digits reproduce the shortest form of any double whose
    shortest form has at most fifteen digits (every price with a few decimals),
    and ``%g`` formatting is exact, so 1.00005 becomes 1.0001 as written.
    """
    x = _col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.format_string("%.15g", x).cast("decimal(38,4)")
    )


def ntz_literal(value) -> Column:
    """A Python datetime as a timestamp_ntz literal, whatever the session time zone.

    A naive ``datetime`` handed to ``F.lit`` becomes a zoned timestamp and
    would shift when cast; going through its text keeps the wall-clock value.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def iso_fetch_time(ts: Column | str) -> Column:
    """A timestamp as ISO text YYYY-MM-DDTHH:MM:SS[.ffffff], fraction dropped when zero."""
    t = _col(ts)
    fraction = F.date_format(t, "SSSSSS")
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(fraction == "000000", base).otherwise(F.concat(base, F.lit("."), fraction))
