-- Daily breadth: distinct symbols, up/down/flat rows, total volume, advance ratio.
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
SELECT price_date, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols,
       CAST(count_if(price_direction = 'UP') AS BIGINT) AS up,
       CAST(count_if(price_direction = 'DOWN') AS BIGINT) AS down,
       CAST(count_if(price_direction = 'FLAT') AS BIGINT) AS flat,
       CAST(sum(CAST(volume AS HUGEINT)) AS DECIMAL(38,0)) AS total_volume,
       CAST(CASE WHEN count_if(price_direction IN ('UP', 'DOWN')) = 0 THEN NULL ELSE
         ((2 * CAST(count_if(price_direction = 'UP') AS HUGEINT) * 10000 + count_if(price_direction IN ('UP', 'DOWN')))
           // (2 * count_if(price_direction IN ('UP', 'DOWN')))) * 0.0001 END AS DECIMAL(6,4)) AS advance_ratio
FROM staged GROUP BY price_date
