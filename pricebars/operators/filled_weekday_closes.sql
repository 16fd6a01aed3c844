-- Gap-free weekday close series per symbol, carrying the last close forward.
WITH dedup AS (
  SELECT symbol, date, v.open AS open, v.high AS high, v.low AS low, v.close AS close, v.volume AS volume,
         v.fetched_at AS fetched_at, v.loaded_at AS loaded_at FROM (
    SELECT upper(trim(symbol, ' ')) AS symbol, date,
           arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume, 'fetched_at': fetched_at, 'loaded_at': loaded_at},
                   [coalesce(epoch_us(fetched_at), -9223372036854775807), coalesce(epoch_us(loaded_at), -9223372036854775807),
                    coalesce(CAST(round(close * 10000) AS BIGINT), -9223372036854775807), coalesce(CAST(round(high * 10000) AS BIGINT), -9223372036854775807),
                    coalesce(CAST(round(low * 10000) AS BIGINT), -9223372036854775807), coalesce(CAST(round(open * 10000) AS BIGINT), -9223372036854775807),
                    coalesce(volume, -9223372036854775807)]) AS v
    FROM raw_prices WHERE symbol IS NOT NULL AND date IS NOT NULL
    GROUP BY upper(trim(symbol, ' ')), date)), k AS (SELECT symbol, date, close FROM dedup WHERE close > 0),
sp AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM k GROUP BY symbol),
cal AS (SELECT symbol, CAST(d AS DATE) AS d FROM sp, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d))
SELECT c.symbol, c.d AS date,
  (SELECT arg_max(k.close, k.date) FROM k WHERE k.symbol = c.symbol AND k.date <= c.d) AS close,
  NOT EXISTS (SELECT 1 FROM k WHERE k.symbol = c.symbol AND k.date = c.d) AS filled
FROM cal c WHERE dayofweek(c.d) BETWEEN 1 AND 5
