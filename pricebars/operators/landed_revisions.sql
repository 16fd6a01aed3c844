-- Landed (symbol, date) keys with two or more distinct value tuples, first and last close.
WITH recs AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, CAST(date AS DATE) AS date,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(10,4)) AS open, CAST(CAST(high AS VARCHAR) AS DECIMAL(10,4)) AS high,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(10,4)) AS low, CAST(CAST(close AS VARCHAR) AS DECIMAL(10,4)) AS close,
         volume, CAST(fetched_at AS TIMESTAMP) AS fetched_at, snapshot_date
  FROM landed_bars
), o AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, snapshot_date DESC, close DESC NULLS LAST) AS first_rn,
    row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, snapshot_date DESC, close DESC NULLS LAST) AS last_rn
  FROM recs)
SELECT symbol, date, CAST(count(DISTINCT (open, high, low, close, volume)) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS fetches,
       max(CASE WHEN first_rn = 1 THEN close END) AS first_close,
       max(CASE WHEN last_rn = 1 THEN close END) AS last_close
FROM o GROUP BY symbol, date HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
