-- One typed row for each delivered record, without repeated deliveries, lines and headers.
WITH content AS (
  SELECT file_id, string_agg(line_no || ':' || length(line) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM trade_lines GROUP BY file_id
), g AS (
  SELECT c.file_id, c.body, f.delivered_at,
    first_value(c.file_id) OVER (PARTITION BY c.body ORDER BY f.delivered_at, c.file_id) AS original_file_id
  FROM content c JOIN trade_files f USING (file_id)
), fields AS (
  SELECT file_id, line_no, line,
    regexp_replace(coalesce(string_split(line, chr(59))[1], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS country,
    regexp_replace(coalesce(string_split(line, chr(59))[2], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS year,
    regexp_replace(coalesce(string_split(line, chr(59))[3], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS field_2,
    regexp_replace(coalesce(string_split(line, chr(59))[4], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS field_3,
    regexp_replace(coalesce(string_split(line, chr(59))[5], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS flow,
    regexp_replace(coalesce(string_split(line, chr(59))[6], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS price,
    regexp_replace(coalesce(string_split(line, chr(59))[7], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS field_6,
    regexp_replace(coalesce(string_split(line, chr(59))[8], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS field_7,
    regexp_replace(coalesce(string_split(line, chr(59))[9], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS amount,
    regexp_replace(coalesce(string_split(line, chr(59))[10], ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g') AS category
  FROM trade_lines
  WHERE line_no > 1 AND len(string_split(line, ';')) = 10 AND regexp_matches(line, '[^;\x00-\x20]')
    AND file_id NOT IN (SELECT file_id FROM g WHERE file_id <> original_file_id)
), body AS (
  SELECT * FROM fields WHERE NOT (lower(country) = 'country' AND lower(year) = 'year')
  QUALIFY row_number() OVER (PARTITION BY file_id, line ORDER BY line_no) = 1
), country_name AS (
  SELECT lower(country) AS key, arg_min(country, (-n, country)) AS chosen FROM (SELECT country, count(*) AS n FROM body GROUP BY country) GROUP BY key
), flow_name AS (
  SELECT lower(flow) AS key, arg_min(flow, (-n, flow)) AS chosen FROM (SELECT flow, count(*) AS n FROM body GROUP BY flow) GROUP BY key
), category_name AS (
  SELECT lower(category) AS key, arg_min(category, (-n, category)) AS chosen FROM (SELECT category, count(*) AS n FROM body GROUP BY category) GROUP BY key
)
SELECT file_id, line_no, nullif(c.chosen, '') AS country,
  CASE WHEN regexp_full_match(year, '[0-9]{4}(\.0)?') THEN year[:4]::INT END AS year,
  nullif(field_2, '') AS field_2, nullif(field_3, '') AS field_3, nullif(f.chosen, '') AS flow,
  CASE WHEN regexp_full_match(price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(price, '[fFdD]$', '') AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(field_6, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(field_6, '[fFdD]$', '') AS DOUBLE) END AS field_6,
  nullif(field_7, '') AS field_7,
  CASE WHEN regexp_full_match(amount, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(amount, '[fFdD]$', '') AS DOUBLE) END AS amount,
  nullif(k.chosen, '') AS category
FROM body JOIN country_name c ON c.key = lower(country) JOIN flow_name f ON f.key = lower(flow) JOIN category_name k ON k.key = lower(category)
