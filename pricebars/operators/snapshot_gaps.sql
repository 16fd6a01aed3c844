-- Bars a symbol's previous snapshot held, inside both snapshots' date ranges, that the next snapshot lacks.
WITH k AS (
  SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol, snapshot_date, TRY_CAST(date AS DATE) AS date
  FROM landed_bars WHERE TRY_CAST(date AS DATE) IS NOT NULL
), s AS (
  SELECT symbol, snapshot_date, min(date) AS lo, max(date) AS hi FROM k GROUP BY symbol, snapshot_date
), p AS (
  SELECT symbol, snapshot_date, lo, hi,
         lag(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS prev_snapshot_date,
         lag(lo) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS prev_lo,
         lag(hi) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS prev_hi
  FROM s
), m AS (
  SELECT p.symbol, p.snapshot_date, p.prev_snapshot_date, e.date
  FROM p JOIN k e ON e.symbol = p.symbol AND e.snapshot_date = p.prev_snapshot_date
  WHERE e.date >= greatest(p.lo, p.prev_lo) AND e.date <= least(p.hi, p.prev_hi)
    AND NOT EXISTS (SELECT 1 FROM k c WHERE c.symbol = p.symbol AND c.snapshot_date = p.snapshot_date AND c.date = e.date)
)
SELECT symbol, snapshot_date, prev_snapshot_date, CAST(count(*) AS BIGINT) AS missing_bars,
       min(date) AS first_missing, max(date) AS last_missing
FROM m GROUP BY symbol, snapshot_date, prev_snapshot_date
