-- Responses and distinct symbol texts per UTC request day and outcome.
WITH cls AS (
  SELECT request_id, watch_id, symbol, requested_at, body,
         CASE WHEN json_valid(body) THEN json_extract(body, '$."Time Series (Daily)"') END AS series,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS top_keys
  FROM api_responses
), ent AS (
  SELECT request_id, series, k.pos, json_keys(series)[k.pos] AS d
  FROM cls, LATERAL (SELECT unnest(range(1, len(json_keys(series)) + 1)) AS pos) k
  WHERE top_keys IS NOT NULL AND json_type(series) = 'OBJECT'
), fld AS (
  SELECT request_id, pos, d,
         (series -> ('$."' || d || '"')) ->> '1. open' AS o,
         (series -> ('$."' || d || '"')) ->> '2. high' AS h,
         (series -> ('$."' || d || '"')) ->> '3. low' AS l,
         (series -> ('$."' || d || '"')) ->> '4. close' AS c,
         (series -> ('$."' || d || '"')) ->> '5. volume' AS v
  FROM ent
), chk AS (
  SELECT request_id, count(*) AS bars,
         bool_and(coalesce(regexp_full_match(o, '-?[0-9]+(\.[0-9]+)?'), false)
              AND coalesce(regexp_full_match(h, '-?[0-9]+(\.[0-9]+)?'), false)
              AND coalesce(regexp_full_match(l, '-?[0-9]+(\.[0-9]+)?'), false)
              AND coalesce(regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?'), false)
              AND coalesce(regexp_full_match(v, '[0-9]+'), false)) AS all_ok
  FROM fld GROUP BY request_id
), outcome AS (
  SELECT c.request_id, c.watch_id, c.symbol, c.requested_at,
    CASE WHEN c.body IS NULL THEN 'no_body'
         WHEN c.top_keys IS NULL THEN 'not_json'
         WHEN coalesce(k.bars, 0) > 0 THEN CASE WHEN k.all_ok THEN 'ok' ELSE 'bad_bar' END
         WHEN list_contains(c.top_keys, 'Note') THEN 'note'
         WHEN list_contains(c.top_keys, 'Information') THEN 'information'
         WHEN list_contains(c.top_keys, 'Error Message') THEN 'error'
         ELSE 'empty' END AS outcome,
    coalesce(k.bars, 0) AS n_bars
  FROM cls c LEFT JOIN chk k ON c.request_id = k.request_id
)
SELECT CAST(requested_at AS DATE) AS request_day, outcome,
       CAST(count(*) AS BIGINT) AS responses, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols
FROM outcome GROUP BY 1, 2
