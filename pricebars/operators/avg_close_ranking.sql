-- Every scorecard symbol numbered by rounded average close, highest first.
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
), card AS (
  SELECT symbol, CAST(count(*) AS BIGINT) AS total_trading_days,
         CAST(((2 * sum(CAST(round(close * 10000) AS HUGEINT)) + count(*)) // (2 * count(*))) * 0.0001 AS DECIMAL(10,4)) AS avg_close_price,
         CAST(count_if(price_direction = 'UP') AS BIGINT) AS up_days,
         CAST(((2 * CAST(count_if(price_direction = 'UP') AS HUGEINT) * 10000 + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) AS win_rate_pct
  FROM staged GROUP BY symbol
)
SELECT CAST(row_number() OVER (ORDER BY avg_close_price DESC, symbol) AS INTEGER) AS position, symbol, avg_close_price
FROM card
