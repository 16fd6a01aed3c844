-- The data columns of the landed records, in record order, with their types.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
  (1, 'symbol', 'string'), (2, 'date', 'string'), (3, 'open', 'double'), (4, 'high', 'double'),
  (5, 'low', 'double'), (6, 'close', 'double'), (7, 'volume', 'bigint'), (8, 'fetched_at', 'string')
) AS t(position, column_name, data_type)
WHERE EXISTS (SELECT 1 FROM landed_bars)
