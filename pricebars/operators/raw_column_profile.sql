-- Rows, NULLs, distinct values and min/max as text for every raw column.
WITH t AS (SELECT * FROM raw_prices)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
       CAST(distinct_values AS BIGINT) AS distinct_values, min_value, max_value FROM (
  SELECT 'symbol' AS column_name, count(*) AS rows, count_if(symbol IS NULL) AS nulls, count(DISTINCT symbol) AS distinct_values, min(symbol) AS min_value, max(symbol) AS max_value FROM t UNION ALL
  SELECT 'date', count(*), count_if(date IS NULL), count(DISTINCT date), strftime(min(date), '%Y-%m-%d'), strftime(max(date), '%Y-%m-%d') FROM t UNION ALL
  SELECT 'open', count(*), count_if(open IS NULL), count(DISTINCT open), CAST(min(open) AS VARCHAR), CAST(max(open) AS VARCHAR) FROM t UNION ALL
  SELECT 'high', count(*), count_if(high IS NULL), count(DISTINCT high), CAST(min(high) AS VARCHAR), CAST(max(high) AS VARCHAR) FROM t UNION ALL
  SELECT 'low', count(*), count_if(low IS NULL), count(DISTINCT low), CAST(min(low) AS VARCHAR), CAST(max(low) AS VARCHAR) FROM t UNION ALL
  SELECT 'close', count(*), count_if(close IS NULL), count(DISTINCT close), CAST(min(close) AS VARCHAR), CAST(max(close) AS VARCHAR) FROM t UNION ALL
  SELECT 'volume', count(*), count_if(volume IS NULL), count(DISTINCT volume), CAST(min(volume) AS VARCHAR), CAST(max(volume) AS VARCHAR) FROM t UNION ALL
  SELECT 'fetched_at', count(*), count_if(fetched_at IS NULL), count(DISTINCT fetched_at), strftime(min(fetched_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(fetched_at), '%Y-%m-%d %H:%M:%S.%f') FROM t UNION ALL
  SELECT 'loaded_at', count(*), count_if(loaded_at IS NULL), count(DISTINCT loaded_at), strftime(min(loaded_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(loaded_at), '%Y-%m-%d %H:%M:%S.%f') FROM t
)
