"""Column builders shared by the operators (all JVM-side expressions)."""

from pricebars.functions.columns import (
    day_of_week,
    iso_fetch_time,
    normalize_symbol,
    ntz_literal,
    pct_change,
    price_change,
    price_direction,
    price_from_double,
    round_div,
    violates,
)
