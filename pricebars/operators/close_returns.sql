-- Close-to-close returns of deduplicated bars with close > 0, 8 places.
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
    GROUP BY upper(trim(symbol, ' ')), date)), k AS (
  SELECT symbol, date, close, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
         lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
  FROM dedup WHERE close > 0)
SELECT symbol, date, prev_date, close,
  CAST((sign(CAST(round((close - prev_close) * 10000) AS HUGEINT))
       * ((2 * abs(CAST(round((close - prev_close) * 10000) AS HUGEINT)) * 100000000 + CAST(round(prev_close * 10000) AS HUGEINT))
          // (2 * CAST(round(prev_close * 10000) AS HUGEINT)))) * 0.00000001 AS DECIMAL(20,8)) AS daily_return
FROM k WHERE prev_close IS NOT NULL
