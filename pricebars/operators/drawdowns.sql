-- Each symbol's largest fall from its running peak close, with peak and trough dates.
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
  SELECT symbol, date, CAST(round(close * 10000) AS HUGEINT) AS c,
         max(CAST(round(close * 10000) AS HUGEINT)) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS pk
  FROM dedup WHERE close > 0
), p AS (
  SELECT k.*, (SELECT min(k2.date) FROM k k2 WHERE k2.symbol = k.symbol AND k2.c = k.pk AND k2.date <= k.date) AS peak_date,
         ((pk - c) * CAST('100000000000000000000000000' AS HUGEINT)) // pk AS ddkey,
         ((2 * (pk - c) * 1000000 + pk) // (2 * pk)) AS dd6
  FROM k
), r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ddkey DESC, date) AS rn FROM p)
SELECT symbol, CAST(dd6 * 0.000001 AS DECIMAL(10,6)) AS max_drawdown, peak_date, date AS trough_date FROM r WHERE rn = 1
