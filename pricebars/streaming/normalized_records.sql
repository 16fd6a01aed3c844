-- Every landed record once, symbol trimmed of spaces and upper-cased.
SELECT upper(trim(symbol, ' ')) AS symbol, date, open, high, low, close, volume, fetched_at, snapshot_date
FROM landed_bars
