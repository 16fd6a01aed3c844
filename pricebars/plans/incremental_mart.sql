-- Summary mart rows (symbol, date, close and the four frames), as a full rebuild gives them.
WITH s AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, date AS price_date,
         CAST(year(date) AS INTEGER) AS price_year, CAST(month(date) AS INTEGER) AS price_month,
         open, high, low, close, volume,
         CAST(close - open AS DECIMAL(11,4)) AS price_change,
         CAST(CASE WHEN open IS NULL THEN NULL ELSE
           sign(CAST(round((close - open) * 10000) AS HUGEINT) * 10000)
           * ((2 * abs(CAST(round((close - open) * 10000) AS HUGEINT) * 10000) + CAST(round(open * 10000) AS HUGEINT))
              // (2 * CAST(round(open * 10000) AS HUGEINT))) * 0.01 END AS DECIMAL(18,2)) AS pct_change,
         CASE WHEN close > open THEN 'UP' WHEN close < open THEN 'DOWN' ELSE 'FLAT' END AS price_direction,
         CAST(round(close * 10000) AS HUGEINT) AS cu
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0 AND volume > 0
), f AS (
  SELECT *,
    sum(cu) OVER (PARTITION BY symbol ORDER BY price_date ASC NULLS FIRST, close ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(cu) OVER (PARTITION BY symbol ORDER BY price_date ASC NULLS FIRST, close ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    sum(cu) OVER (PARTITION BY symbol ORDER BY price_date ASC NULLS FIRST, close ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
                  ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
    count(cu) OVER (PARTITION BY symbol ORDER BY price_date ASC NULLS FIRST, close ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
                  ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
    max(high) OVER (PARTITION BY symbol ORDER BY price_date ASC NULLS FIRST, close ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
                  ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS hi252,
    min(low) OVER (PARTITION BY symbol ORDER BY price_date ASC NULLS FIRST, close ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
                  ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS lo252
  FROM s
)
SELECT symbol, price_date, close,
       CAST(((2 * s7 + n7) // (2 * n7)) * 0.0001 AS DECIMAL(10,4)) AS moving_avg_7d,
       CAST(((2 * s30 + n30) // (2 * n30)) * 0.0001 AS DECIMAL(10,4)) AS moving_avg_30d,
       CAST(hi252 AS DECIMAL(10,4)) AS week_52_high,
       CAST(lo252 AS DECIMAL(10,4)) AS week_52_low
FROM f
