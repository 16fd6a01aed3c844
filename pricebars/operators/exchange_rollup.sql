-- Direction counts rolled up symbol -> watchlist exchange -> grand total.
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
),
ex AS (SELECT upper(trim(symbol, ' ')) AS symbol, min(exchange) AS exchange FROM watchlist GROUP BY 1),
per AS (
  SELECT s.symbol, ex.exchange, count(*) AS days, count_if(price_direction = 'UP') AS up,
         count_if(price_direction = 'DOWN') AS down, count_if(price_direction = 'FLAT') AS flat
  FROM staged s LEFT JOIN ex ON s.symbol = ex.symbol GROUP BY s.symbol, ex.exchange
), r AS (
  SELECT exchange, symbol, GROUPING(exchange, symbol) AS g, sum(days) AS days, sum(up) AS up, sum(down) AS down, sum(flat) AS flat
  FROM per GROUP BY ROLLUP (exchange, symbol)
)
SELECT CASE g WHEN 0 THEN 'symbol' WHEN 1 THEN 'exchange' ELSE 'total' END AS level,
       exchange, symbol, CAST(days AS BIGINT) AS days, CAST(up AS BIGINT) AS up_days,
       CAST(down AS BIGINT) AS down_days, CAST(flat AS BIGINT) AS flat_days,
       CAST(((2 * CAST(up AS HUGEINT) * 10000 + days) // (2 * days)) * 0.01 AS DECIMAL(5,2)) AS win_rate_pct
FROM r
