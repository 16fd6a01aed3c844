-- One row per normalised (symbol, date) over all landed rows: latest fetched values and versions.
WITH recs AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, CAST(date AS DATE) AS date,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(10,4)) AS open, CAST(CAST(high AS VARCHAR) AS DECIMAL(10,4)) AS high,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(10,4)) AS low, CAST(CAST(close AS VARCHAR) AS DECIMAL(10,4)) AS close,
         volume, CAST(fetched_at AS TIMESTAMP) AS fetched_at, snapshot_date
  FROM landed_bars
), o AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, date) AS versions,
    row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, snapshot_date DESC, close DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM recs)
SELECT symbol, date, open, high, low, close, volume, fetched_at, CAST(versions AS BIGINT) AS versions FROM o WHERE rn = 1
