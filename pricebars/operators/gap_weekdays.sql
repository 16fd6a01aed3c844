-- Weekdays strictly between each symbol's first and last staged date with no bar.
WITH staged AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, date AS price_date,
         CAST(year(date) AS INTEGER) AS price_year, CAST(month(date) AS INTEGER) AS price_month,
         CAST(dayofweek(date) AS INTEGER) AS day_of_week,
         open, high, low, close, volume, fetched_at,
         CAST(CASE WHEN open IS NULL THEN NULL ELSE
           sign(CAST(round((close - open) * 10000) AS HUGEINT) * 10000)
           * ((2 * abs(CAST(round((close - open) * 10000) AS HUGEINT) * 10000) + CAST(round(open * 10000) AS HUGEINT))
              // (2 * CAST(round(open * 10000) AS HUGEINT))) * 0.01 END AS DECIMAL(18,2)) AS pct_change,
         CASE WHEN close > open THEN 'UP' WHEN close < open THEN 'DOWN' ELSE 'FLAT' END AS price_direction
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0 AND volume > 0
), sp AS (SELECT symbol, min(price_date) AS lo, max(price_date) AS hi FROM staged GROUP BY symbol),
cal AS (
  SELECT symbol, CAST(d AS DATE) AS d FROM sp, LATERAL (SELECT unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS d)
  WHERE lo + 1 <= hi - 1)
SELECT c.symbol, c.d AS missing_date FROM cal c
WHERE dayofweek(c.d) BETWEEN 1 AND 5
  AND NOT EXISTS (SELECT 1 FROM staged s WHERE s.symbol = c.symbol AND s.price_date = c.d)
