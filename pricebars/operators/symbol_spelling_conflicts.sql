-- Raw spellings that normalise to a code shared with another spelling.
WITH s AS (SELECT symbol AS spelling, upper(trim(symbol, ' ')) AS code, count(*) AS rows
           FROM raw_prices WHERE symbol IS NOT NULL GROUP BY symbol),
c AS (SELECT code FROM s GROUP BY code HAVING count(*) >= 2)
SELECT s.code, s.spelling, CAST(s.rows AS BIGINT) AS rows FROM s JOIN c ON s.code = c.code
