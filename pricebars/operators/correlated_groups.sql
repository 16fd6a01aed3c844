-- Connected groups of symbols whose daily returns correlate at 0.9 or more over 60+ shared dates.
WITH RECURSIVE dedup AS (
  SELECT symbol, date, v.close AS close FROM (
    SELECT upper(trim(symbol, ' ')) AS symbol, date,
           arg_max({'close': close},
                   [coalesce(epoch_us(fetched_at), -9223372036854775807), coalesce(epoch_us(loaded_at), -9223372036854775807),
                    coalesce(CAST(round(close * 10000) AS BIGINT), -9223372036854775807), coalesce(CAST(round(high * 10000) AS BIGINT), -9223372036854775807),
                    coalesce(CAST(round(low * 10000) AS BIGINT), -9223372036854775807), coalesce(CAST(round(open * 10000) AS BIGINT), -9223372036854775807),
                    coalesce(volume, -9223372036854775807)]) AS v
    FROM raw_prices WHERE symbol IS NOT NULL AND date IS NOT NULL
    GROUP BY upper(trim(symbol, ' ')), date)
), k AS (
  SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
  FROM dedup WHERE close > 0
), r AS (
  SELECT symbol, date,
    CAST(CAST((sign(CAST(round((close - prev_close) * 10000) AS HUGEINT))
       * ((2 * abs(CAST(round((close - prev_close) * 10000) AS HUGEINT)) * 100000000 + CAST(round(prev_close * 10000) AS HUGEINT))
          // (2 * CAST(round(prev_close * 10000) AS HUGEINT)))) * 0.00000001 AS DECIMAL(20,8)) AS DOUBLE) AS ret
  FROM k WHERE prev_close IS NOT NULL
), edges AS (
  SELECT a.symbol AS a, b.symbol AS b FROM r a JOIN r b ON a.date = b.date AND a.symbol < b.symbol
  GROUP BY a.symbol, b.symbol HAVING count(*) >= 60 AND corr(a.ret, b.ret) >= 0.9
), e AS (SELECT a AS src, b AS dst FROM edges UNION SELECT b, a FROM edges),
reach(node, label) AS (
  SELECT src, src FROM e
  UNION
  SELECT e.dst, reach.label FROM reach JOIN e ON reach.node = e.src
), comp AS (SELECT node, min(label) AS group_id FROM reach GROUP BY node)
SELECT node AS symbol, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM comp
