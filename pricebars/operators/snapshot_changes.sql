-- Bars added, removed or changed between the two latest snapshot dates.
WITH recs AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, CAST(date AS DATE) AS date,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(10,4)) AS open, CAST(CAST(high AS VARCHAR) AS DECIMAL(10,4)) AS high,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(10,4)) AS low, CAST(CAST(close AS VARCHAR) AS DECIMAL(10,4)) AS close,
         volume, CAST(fetched_at AS TIMESTAMP) AS fetched_at, snapshot_date
  FROM landed_bars
),
d AS (SELECT snapshot_date FROM (SELECT DISTINCT snapshot_date FROM landed_bars) ORDER BY snapshot_date DESC LIMIT 2),
nd AS (SELECT max(snapshot_date) AS v FROM d), od AS (SELECT min(snapshot_date) AS v FROM d),
b AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, symbol, date ORDER BY fetched_at DESC NULLS LAST, close DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM recs WHERE snapshot_date IN (SELECT snapshot_date FROM d)),
o AS (SELECT * FROM b WHERE rn = 1 AND snapshot_date = (SELECT v FROM od)),
n AS (SELECT * FROM b WHERE rn = 1 AND snapshot_date = (SELECT v FROM nd)),
j AS (
  SELECT coalesce(n.symbol, o.symbol) AS symbol, coalesce(n.date, o.date) AS date,
    CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed'
         WHEN (o.open, o.high, o.low, o.close, o.volume) IS DISTINCT FROM (n.open, n.high, n.low, n.close, n.volume) THEN 'changed' END AS status,
    o.close AS old_close, n.close AS new_close
  FROM o FULL OUTER JOIN n ON o.symbol = n.symbol AND o.date = n.date)
SELECT * FROM j WHERE status IS NOT NULL
