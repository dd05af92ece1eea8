-- Lowest and highest amount per country and year; a NaN makes both NaN.
WITH body AS (
  SELECT file_id, line_no, string_split(line, ';') AS parts
  FROM trade_lines WHERE line_no > 1
), f AS (
  SELECT file_id, line_no, len(parts) AS n_fields,
    regexp_replace(coalesce(parts[1], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
    regexp_replace(coalesce(parts[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
    regexp_replace(coalesce(parts[5], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS flow,
    regexp_replace(coalesce(parts[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price,
    regexp_replace(coalesce(parts[9], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount,
    regexp_replace(coalesce(parts[10], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
  FROM body
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
      THEN TRY_CAST(regexp_replace(price, '[fFdD]$', '') AS DOUBLE) END AS price_num,
    CASE WHEN regexp_full_match(amount, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
      THEN TRY_CAST(regexp_replace(amount, '[fFdD]$', '') AS DOUBLE) END AS amount_num
  FROM f
)
SELECT country, year,
  CASE WHEN bool_or(isnan(amount_num)) THEN 'NaN'::DOUBLE ELSE min(amount_num) END AS min_amount,
  CASE WHEN bool_or(isnan(amount_num)) THEN 'NaN'::DOUBLE ELSE max(amount_num) END AS max_amount
FROM v WHERE country <> '' AND year <> '' AND amount_num IS NOT NULL GROUP BY country, year
