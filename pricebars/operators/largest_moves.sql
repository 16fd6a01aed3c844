-- The hundred staged bars with the largest absolute percent change.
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
)
SELECT CAST(row_number() OVER (ORDER BY abs(pct_change) DESC, symbol, price_date, close NULLS FIRST, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST) AS INTEGER) AS rank,
       symbol, price_date, open, close, pct_change
FROM staged WHERE pct_change IS NOT NULL
ORDER BY rank LIMIT 100
