-- Per file: lines, full records, valid prices and amounts.
WITH f AS (
  SELECT file_id, line_no, len(string_split(line, ';')) AS n_fields,
    regexp_replace(coalesce(string_split(line, ';')[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price,
    regexp_replace(coalesce(string_split(line, ';')[9], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount
  FROM trade_lines WHERE line_no > 1
)
SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE n_fields >= 10) AS n_records,
  count(*) FILTER (WHERE regexp_full_match(price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')) AS n_price_valid,
  count(*) FILTER (WHERE regexp_full_match(amount, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')) AS n_amount_valid
FROM f GROUP BY file_id
