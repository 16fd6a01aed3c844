-- Landed records and distinct symbol texts per one-hour window of fetch time.
SELECT date_trunc('hour', CAST(fetched_at AS TIMESTAMP)) AS window_start,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols
FROM landed_bars GROUP BY 1
