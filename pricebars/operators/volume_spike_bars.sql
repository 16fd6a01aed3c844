-- Bars with volume above three times the mean of the previous 30 volumes.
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
    GROUP BY upper(trim(symbol, ' ')), date)), f AS (
  SELECT symbol, date, volume,
    sum(CAST(volume AS HUGEINT)) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS s,
    count(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n
  FROM dedup WHERE volume IS NOT NULL)
SELECT symbol, date, volume,
  CAST((sign(s) * ((2 * abs(s) * 100 + 30) // 60)) * 0.01 AS DECIMAL(22,2)) AS avg_volume_30,
  CAST(CASE WHEN s = 0 THEN NULL ELSE (sign(CAST(volume AS HUGEINT) * s) * ((2 * abs(CAST(volume AS HUGEINT)) * 30 * 10000 + abs(s)) // (2 * abs(s)))) * 0.0001 END AS DECIMAL(24,4)) AS ratio
FROM f WHERE n = 30 AND CAST(volume AS HUGEINT) * 30 > 3 * s
