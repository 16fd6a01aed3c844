-- The latest snapshot date's landed records as typed raw rows, loaded at 06:00 of that date.
WITH d AS (SELECT max(snapshot_date) AS v FROM landed_bars)
SELECT symbol, CAST(date AS DATE) AS date,
       CAST(CAST(open AS VARCHAR) AS DECIMAL(10,4)) AS open, CAST(CAST(high AS VARCHAR) AS DECIMAL(10,4)) AS high,
       CAST(CAST(low AS VARCHAR) AS DECIMAL(10,4)) AS low, CAST(CAST(close AS VARCHAR) AS DECIMAL(10,4)) AS close,
       volume, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
       CAST(CAST(snapshot_date AS DATE) + INTERVAL 6 HOUR AS TIMESTAMP) AS loaded_at
FROM landed_bars WHERE snapshot_date = (SELECT v FROM d)
