-- Records, distinct symbol texts and most rows of one symbol per snapshot date.
WITH c AS (SELECT snapshot_date, symbol, count(*) AS n FROM landed_bars GROUP BY snapshot_date, symbol)
SELECT snapshot_date, CAST(sum(n) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS symbols,
       CAST(max(n) AS BIGINT) AS rows_per_symbol_max
FROM c GROUP BY snapshot_date
