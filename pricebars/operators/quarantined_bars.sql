-- Raw rows failing at least one row-level check, with the failed checks in order.
WITH t AS (
  SELECT *, list_filter([
    CASE WHEN symbol IS NULL THEN 'symbol_null' END,
    CASE WHEN date IS NULL THEN 'date_null' END,
    CASE WHEN NOT coalesce(close > 0, false) THEN 'close_not_positive' END,
    CASE WHEN NOT coalesce(high >= low, false) THEN 'high_below_low' END,
    CASE WHEN coalesce(volume = 0, false) AND NOT coalesce(symbol IN ('TCS', 'INFY'), false) THEN 'zero_volume' END,
    CASE WHEN NOT coalesce(open > 0, false) THEN 'open_not_positive' END,
    CASE WHEN coalesce(date > DATE '2025-01-01', false) THEN 'future_date' END,
    CASE WHEN NOT coalesce(close BETWEEN 0.01 AND 10000, false) THEN 'close_out_of_range' END,
    CASE WHEN NOT coalesce(high >= close, false) THEN 'high_below_close' END,
    CASE WHEN NOT coalesce(low <= close, false) THEN 'low_above_close' END,
    CASE WHEN NOT coalesce(volume < 10000000000, false) THEN 'volume_cap' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM raw_prices)
SELECT * FROM t WHERE len(failed_checks) > 0
