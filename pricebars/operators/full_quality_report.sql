-- The fourteen raw-table checks: (check, passed, observed). A NULL operand is a
-- violation unless stated; as_of is 2025-01-01.
WITH t AS (
  SELECT count(*) AS n,
    count_if(symbol IS NULL) AS symbol_null,
    count_if(date IS NULL) AS date_null,
    count_if(NOT coalesce(close > 0, false)) AS close_np,
    count_if(NOT coalesce(high >= low, false)) AS hl,
    count_if(coalesce(volume = 0, false) AND NOT coalesce(symbol IN ('TCS', 'INFY'), false)) AS zv,
    count_if(NOT coalesce(open > 0, false)) AS open_np,
    count_if(coalesce(date > DATE '2025-01-01', false)) AS future,
    max(date) AS max_date,
    count_if(NOT coalesce(close BETWEEN 0.01 AND 10000, false)) AS cr,
    count_if(NOT coalesce(high >= close, false)) AS hc,
    count_if(NOT coalesce(low <= close, false)) AS lc,
    count_if(NOT coalesce(volume < 10000000000, false)) AS vc
  FROM raw_prices
), k AS (SELECT count(*) AS keys FROM (SELECT DISTINCT symbol, date FROM raw_prices)),
syms AS (SELECT DISTINCT symbol FROM raw_prices),
exp(symbol) AS (VALUES ('MSFT'), ('GOOGL'), ('AMZN'), ('INFY'), ('TCS')),
sd AS (
  SELECT (SELECT count(*) FROM syms WHERE symbol IS NULL OR symbol NOT IN (SELECT symbol FROM exp))
       + (SELECT count(*) FROM exp WHERE symbol NOT IN (SELECT symbol FROM syms WHERE symbol IS NOT NULL)) AS diff
), mr AS (SELECT min(c) AS m FROM (SELECT count(*) AS c FROM raw_prices WHERE symbol IS NOT NULL GROUP BY symbol))
SELECT c AS "check", p AS passed, CAST(o AS BIGINT) AS observed FROM (
  SELECT 'dq_symbol_not_null' c, symbol_null = 0 p, symbol_null o FROM t UNION ALL
  SELECT 'dq_date_not_null', date_null = 0, date_null FROM t UNION ALL
  SELECT 'dq_close_positive', close_np = 0, close_np FROM t UNION ALL
  SELECT 'dq_high_ge_low', hl = 0, hl FROM t UNION ALL
  SELECT 'dq_no_zero_volume', zv = 0, zv FROM t UNION ALL
  SELECT 'dq_open_positive', open_np = 0, open_np FROM t UNION ALL
  SELECT 'dq_symbol_set', diff = 0, diff FROM sd UNION ALL
  SELECT 'dq_no_future_dates', coalesce(max_date <= DATE '2025-01-01', false), future FROM t UNION ALL
  SELECT 'dq_close_in_range', cr = 0, cr FROM t UNION ALL
  SELECT 'dq_high_ge_close', hc = 0, hc FROM t UNION ALL
  SELECT 'dq_low_le_close', lc = 0, lc FROM t UNION ALL
  SELECT 'dq_unique_symbol_date', n - keys = 0, n - keys FROM t, k UNION ALL
  SELECT 'dq_min_rows_per_symbol', coalesce(m >= 50, false), m FROM mr UNION ALL
  SELECT 'dq_volume_cap', vc = 0, vc FROM t
)
