-- The eight delivered-file reports in one table.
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
SELECT 'brazil_transaction_count' AS report, 'Brazil' AS key_1, NULL::VARCHAR AS key_2,
  count(*) AS n_transactions, NULL::DOUBLE AS value_1, NULL::DOUBLE AS value_2
FROM v WHERE lower(country) = 'brazil' HAVING count(*) > 0
UNION ALL
SELECT 'transactions_by_year', year, NULL, count(*), NULL, NULL FROM v WHERE year <> '' GROUP BY year
UNION ALL
SELECT 'transactions_by_category', category, NULL, count(*), NULL, NULL FROM v WHERE category <> '' GROUP BY category
UNION ALL
SELECT 'transactions_by_flow', flow, NULL, count(*), NULL, NULL FROM v WHERE flow <> '' GROUP BY flow
UNION ALL
SELECT 'brazil_avg_price_by_year', year, NULL, NULL, avg(price_num), NULL FROM v
WHERE lower(country) = 'brazil' AND price_num IS NOT NULL GROUP BY year
UNION ALL
SELECT 'brazil_price_range_2016', 'Brazil2016Stats', NULL, NULL, min(price_num), max(price_num) FROM v
WHERE lower(country) = 'brazil' AND year = '2016' AND price_num IS NOT NULL AND NOT isnan(price_num) HAVING count(*) > 0
UNION ALL
SELECT 'brazil_export_avg_price_by_year', year, NULL, NULL, avg(price_num), NULL FROM v
WHERE lower(country) = 'brazil' AND lower(flow) = 'export' AND price_num IS NOT NULL GROUP BY year
UNION ALL
SELECT 'amount_range_by_country_year', country, year, NULL,
  CASE WHEN bool_or(isnan(amount_num)) THEN 'NaN'::DOUBLE ELSE min(amount_num) END,
  CASE WHEN bool_or(isnan(amount_num)) THEN 'NaN'::DOUBLE ELSE max(amount_num) END
FROM v WHERE country <> '' AND year <> '' AND amount_num IS NOT NULL GROUP BY country, year
