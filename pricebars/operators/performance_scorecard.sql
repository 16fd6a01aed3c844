-- Per-symbol performance scorecard over staged bars; means and win rate are
-- rounded half away from zero in integer arithmetic.
WITH s AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, date AS price_date, low, high, close, volume,
         CASE WHEN close > open THEN 'UP' WHEN close < open THEN 'DOWN' ELSE 'FLAT' END AS d
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0 AND volume > 0
), g AS (
  SELECT symbol, count(*) AS n, min(price_date) AS first_date, max(price_date) AS last_date,
         min(low) AS lo, max(high) AS hi,
         sum(CAST(round(close * 10000) AS HUGEINT)) AS cs,
         sum(CAST(volume AS HUGEINT)) AS vs,
         count_if(d = 'UP') AS up, count_if(d = 'DOWN') AS down, count_if(d = 'FLAT') AS flat
  FROM s GROUP BY symbol
)
SELECT symbol, CAST(n AS BIGINT) AS total_trading_days, first_date, last_date,
       CAST(lo AS DECIMAL(10,4)) AS all_time_low, CAST(hi AS DECIMAL(10,4)) AS all_time_high,
       CAST(((2 * cs + n) // (2 * n)) * 0.0001 AS DECIMAL(10,4)) AS avg_close_price,
       CAST((2 * vs + n) // (2 * n) AS BIGINT) AS avg_daily_volume,
       CAST(up AS BIGINT) AS up_days, CAST(down AS BIGINT) AS down_days, CAST(flat AS BIGINT) AS flat_days,
       CAST(((2 * CAST(up AS HUGEINT) * 10000 + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS win_rate_pct
FROM g
