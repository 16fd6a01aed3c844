-- Model tests over staging and the scorecard: NULL counts and repeated symbols.
WITH s AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, date AS price_date, close, volume
  FROM raw_prices WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0 AND volume > 0
), p AS (SELECT symbol FROM s GROUP BY symbol)
SELECT test, o = 0 AS passed, CAST(o AS BIGINT) AS observed FROM (
  SELECT 'not_null_stg_symbol' test, count_if(symbol IS NULL) o FROM s UNION ALL
  SELECT 'not_null_stg_price_date', count_if(price_date IS NULL) FROM s UNION ALL
  SELECT 'not_null_stg_close', count_if(close IS NULL) FROM s UNION ALL
  SELECT 'not_null_stg_volume', count_if(volume IS NULL) FROM s UNION ALL
  SELECT 'not_null_perf_symbol', count_if(symbol IS NULL) FROM p UNION ALL
  SELECT 'unique_perf_symbol', (SELECT count(*) FROM (SELECT symbol FROM p WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1))
)
