-- Row-level price checks per landed snapshot date, plus repeated (symbol, date) keys.
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(NOT coalesce(close > 0, false)) AS BIGINT) AS close_not_positive,
  CAST(count_if(NOT coalesce(high >= low, false)) AS BIGINT) AS high_below_low,
  CAST(count_if(NOT coalesce(open > 0, false)) AS BIGINT) AS open_not_positive,
  CAST(count_if(NOT coalesce(close BETWEEN 0.01 AND 10000, false)) AS BIGINT) AS close_out_of_range,
  CAST(count_if(NOT coalesce(high >= close, false)) AS BIGINT) AS high_below_close,
  CAST(count_if(NOT coalesce(low <= close, false)) AS BIGINT) AS low_above_close,
  CAST(count_if(coalesce(volume = 0, false) AND NOT coalesce(symbol IN ('TCS', 'INFY'), false)) AS BIGINT) AS zero_volume,
  CAST(count(*) - count(DISTINCT (symbol, date)) AS BIGINT) AS duplicate_keys
FROM landed_bars GROUP BY snapshot_date
