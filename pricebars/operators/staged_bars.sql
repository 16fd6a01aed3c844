-- Staged bars: valid raw rows, trimmed upper-case symbol, calendar parts,
-- intraday change and percent change (exact, half away from zero) and direction.
SELECT upper(trim(symbol, ' ')) AS symbol,
       date AS price_date,
       CAST(year(date) AS INTEGER) AS price_year,
       CAST(month(date) AS INTEGER) AS price_month,
       CAST(dayofweek(date) AS INTEGER) AS day_of_week,
       open, high, low, close, volume,
       CAST(close - open AS DECIMAL(11,4)) AS price_change,
       CAST(CASE WHEN open IS NULL THEN NULL ELSE
         sign(CAST(round((close - open) * 10000) AS HUGEINT) * 10000)
         * ((2 * abs(CAST(round((close - open) * 10000) AS HUGEINT) * 10000) + CAST(round(open * 10000) AS HUGEINT))
            // (2 * CAST(round(open * 10000) AS HUGEINT))) * 0.01 END AS DECIMAL(18,2)) AS pct_change,
       CASE WHEN close > open THEN 'UP' WHEN close < open THEN 'DOWN' ELSE 'FLAT' END AS price_direction,
       fetched_at
FROM raw_prices
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0 AND volume > 0
