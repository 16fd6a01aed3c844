-- Days where the 7-row average crosses the 30-row average of close.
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
), f AS (
  SELECT symbol, price_date,
    sum(CAST(round(close * 10000) AS HUGEINT)) OVER w7 AS s7, count(*) OVER w7 AS n7,
    sum(CAST(round(close * 10000) AS HUGEINT)) OVER w30 AS s30, count(*) OVER w30 AS n30,
    row_number() OVER w AS rn
  FROM staged
  WINDOW w AS (PARTITION BY symbol ORDER BY price_date, close NULLS FIRST, high NULLS FIRST, low NULLS FIRST),
         w7 AS (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), m AS (
  SELECT symbol, price_date, rn,
    CAST(((2 * s7 + n7) // (2 * n7)) * 0.0001 AS DECIMAL(10,4)) AS moving_avg_7d,
    CAST(((2 * s30 + n30) // (2 * n30)) * 0.0001 AS DECIMAL(10,4)) AS moving_avg_30d
  FROM f
), sg AS (
  SELECT *, sign(moving_avg_7d - moving_avg_30d) AS side,
         lag(sign(moving_avg_7d - moving_avg_30d)) OVER (PARTITION BY symbol ORDER BY rn) AS prev_side
  FROM m
)
SELECT symbol, price_date,
       CASE WHEN prev_side <= 0 AND side > 0 THEN 'golden' ELSE 'death' END AS kind,
       moving_avg_7d, moving_avg_30d
FROM sg WHERE prev_side IS NOT NULL AND ((prev_side <= 0 AND side > 0) OR (prev_side >= 0 AND side < 0))
