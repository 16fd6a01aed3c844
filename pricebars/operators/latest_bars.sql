-- Each staged symbol's latest bar (ties: latest fetch, then greatest prices).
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
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC, fetched_at DESC NULLS LAST,
         close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM staged)
SELECT symbol, price_date, open, high, low, close, volume, price_direction FROM r WHERE rn = 1
