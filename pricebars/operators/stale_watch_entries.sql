-- Active watchlist entries with no landed row in the five latest snapshot dates.
WITH w AS (SELECT snapshot_date FROM (SELECT DISTINCT snapshot_date FROM landed_bars) ORDER BY snapshot_date DESC LIMIT 5),
l AS (SELECT upper(trim(symbol, ' ')) AS code, max(snapshot_date) AS last_snapshot,
             bool_or(snapshot_date IN (SELECT snapshot_date FROM w)) AS recent
      FROM landed_bars GROUP BY 1)
SELECT e.watch_id, e.symbol, l.last_snapshot
FROM watchlist e LEFT JOIN l ON upper(trim(e.symbol, ' ')) = l.code
WHERE e.is_active AND NOT coalesce(l.recent, false)
