-- Row-level check violations per raw symbol text and check.
WITH f AS (
  SELECT symbol,
    symbol IS NULL AS symbol_null,
    date IS NULL AS date_null,
    NOT coalesce(close > 0, false) AS close_not_positive,
    NOT coalesce(high >= low, false) AS high_below_low,
    coalesce(volume = 0, false) AND NOT coalesce(symbol IN ('TCS', 'INFY'), false) AS zero_volume,
    NOT coalesce(open > 0, false) AS open_not_positive,
    coalesce(date > DATE '2025-01-01', false) AS future_date,
    NOT coalesce(close BETWEEN 0.01 AND 10000, false) AS close_out_of_range,
    NOT coalesce(high >= close, false) AS high_below_close,
    NOT coalesce(low <= close, false) AS low_above_close,
    NOT coalesce(volume < 10000000000, false) AS volume_cap
  FROM raw_prices
), u AS (
  UNPIVOT (SELECT symbol, count(*) AS rows,
      count_if(symbol_null) AS symbol_null, count_if(date_null) AS date_null,
      count_if(close_not_positive) AS close_not_positive, count_if(high_below_low) AS high_below_low,
      count_if(zero_volume) AS zero_volume, count_if(open_not_positive) AS open_not_positive,
      count_if(future_date) AS future_date, count_if(close_out_of_range) AS close_out_of_range,
      count_if(high_below_close) AS high_below_close, count_if(low_above_close) AS low_above_close,
      count_if(volume_cap) AS volume_cap
    FROM f GROUP BY symbol)
  ON symbol_null, date_null, close_not_positive, high_below_low, zero_volume, open_not_positive,
     future_date, close_out_of_range, high_below_close, low_above_close, volume_cap
  INTO NAME "check" VALUE violations
)
SELECT symbol, "check", CAST(violations AS BIGINT) AS violations, CAST(rows AS BIGINT) AS rows FROM u WHERE violations > 0
