-- The daily eight-check gate over each landed snapshot as the load would store it.
WITH t AS (
  SELECT snapshot_date, CASE WHEN length(symbol) > 10 THEN NULL ELSE symbol END AS symbol, CAST(date AS DATE) AS date,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(18,4)) AS open, CAST(CAST(high AS VARCHAR) AS DECIMAL(18,4)) AS high,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(18,4)) AS low, CAST(CAST(close AS VARCHAR) AS DECIMAL(18,4)) AS close
  FROM landed_bars
), c AS (
  SELECT snapshot_date, symbol, date,
         CASE WHEN abs(open) >= 1000000 THEN NULL ELSE open END AS open,
         CASE WHEN abs(high) >= 1000000 THEN NULL ELSE high END AS high,
         CASE WHEN abs(low) >= 1000000 THEN NULL ELSE low END AS low,
         CASE WHEN abs(close) >= 1000000 THEN NULL ELSE close END AS close
  FROM t
), g AS (
  SELECT snapshot_date, count(*) AS n,
    count_if(symbol IS NULL) AS symbol_null,
    count_if(date IS NULL) AS date_null,
    count_if(NOT coalesce(close > 0, false)) AS close_np,
    count_if(NOT coalesce(high >= low, false)) AS hl,
    count_if(NOT coalesce(open > 0, false)) AS open_np,
    count_if(NOT coalesce(close BETWEEN 0.01 AND 10000, false)) AS cr,
    count(DISTINCT (symbol, date)) AS keys,
    count(DISTINCT (symbol, 0)) AS syms
  FROM c GROUP BY snapshot_date
)
SELECT snapshot_date, c AS "check", p AS passed, CAST(o AS BIGINT) AS observed FROM (
  SELECT snapshot_date, 'dq_symbol_not_null' c, symbol_null = 0 p, symbol_null o FROM g UNION ALL
  SELECT snapshot_date, 'dq_date_not_null', date_null = 0, date_null FROM g UNION ALL
  SELECT snapshot_date, 'dq_close_positive', close_np = 0, close_np FROM g UNION ALL
  SELECT snapshot_date, 'dq_high_ge_low', hl = 0, hl FROM g UNION ALL
  SELECT snapshot_date, 'dq_open_positive', open_np = 0, open_np FROM g UNION ALL
  SELECT snapshot_date, 'dq_min_symbols', syms >= 3, syms FROM g UNION ALL
  SELECT snapshot_date, 'dq_unique_symbol_date', n - keys = 0, n - keys FROM g UNION ALL
  SELECT snapshot_date, 'dq_close_in_range', cr = 0, cr FROM g
)
