-- The scheduled run's eight raw-table checks: (check, passed, observed).
WITH t AS (
  SELECT count(*) AS n,
    count_if(symbol IS NULL) AS symbol_null,
    count_if(date IS NULL) AS date_null,
    count_if(NOT coalesce(close > 0, false)) AS close_np,
    count_if(NOT coalesce(high >= low, false)) AS hl,
    count_if(NOT coalesce(open > 0, false)) AS open_np,
    count_if(NOT coalesce(close BETWEEN 0.01 AND 10000, false)) AS cr
  FROM raw_prices
), k AS (SELECT count(*) AS keys FROM (SELECT DISTINCT symbol, date FROM raw_prices)),
s AS (SELECT count(*) AS syms FROM (SELECT DISTINCT symbol FROM raw_prices))
SELECT c AS "check", p AS passed, CAST(o AS BIGINT) AS observed FROM (
  SELECT 'dq_symbol_not_null' c, symbol_null = 0 p, symbol_null o FROM t UNION ALL
  SELECT 'dq_date_not_null', date_null = 0, date_null FROM t UNION ALL
  SELECT 'dq_close_positive', close_np = 0, close_np FROM t UNION ALL
  SELECT 'dq_high_ge_low', hl = 0, hl FROM t UNION ALL
  SELECT 'dq_open_positive', open_np = 0, open_np FROM t UNION ALL
  SELECT 'dq_min_symbols', syms >= 3, syms FROM s UNION ALL
  SELECT 'dq_unique_symbol_date', n - keys = 0, n - keys FROM t, k UNION ALL
  SELECT 'dq_close_in_range', cr = 0, cr FROM t
)
