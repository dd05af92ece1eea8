-- Invalid price and amount spellings with their frequency.
WITH f AS (
  SELECT file_id, line_no, len(string_split(line, ';')) AS n_fields,
    regexp_replace(coalesce(string_split(line, ';')[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price,
    regexp_replace(coalesce(string_split(line, ';')[9], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount
  FROM trade_lines WHERE line_no > 1
)
SELECT field, value, count(*) AS n_lines FROM (
  SELECT 'price' AS field, price AS value FROM f UNION ALL SELECT 'amount', amount FROM f
) WHERE value <> '' AND NOT regexp_full_match(value, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
GROUP BY field, value
