-- How late bars reach the raw table, per stored symbol.
WITH r AS (SELECT symbol, fetched_at, date_diff('day', date, CAST(fetched_at AS DATE)) AS lag
           FROM raw_prices WHERE symbol IS NOT NULL AND date IS NOT NULL AND fetched_at IS NOT NULL)
SELECT symbol, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(lag > 5) AS BIGINT) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, min(fetched_at) AS first_fetched
FROM r GROUP BY symbol
