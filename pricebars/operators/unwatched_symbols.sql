-- Normalised raw symbols that no watchlist entry asks for.
SELECT upper(trim(symbol, ' ')) AS symbol, CAST(count(*) AS BIGINT) AS rows, min(date) AS first_date, max(date) AS last_date
FROM raw_prices
WHERE symbol IS NOT NULL
  AND upper(trim(symbol, ' ')) NOT IN (SELECT upper(trim(symbol, ' ')) FROM watchlist WHERE symbol IS NOT NULL)
GROUP BY 1
