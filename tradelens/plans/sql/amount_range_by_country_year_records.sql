-- Amount range per country and year; a NaN makes both NaN.
WITH r AS (
  SELECT record_id, batch_id, country AS raw_country,
    regexp_replace(coalesce(country, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
    regexp_replace(coalesce(year, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
    regexp_replace(coalesce(field_2, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field_2,
    regexp_replace(coalesce(field_3, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field_3,
    regexp_replace(coalesce(flow, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS flow,
    regexp_replace(coalesce(price, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price,
    regexp_replace(coalesce(field_6, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field_6,
    regexp_replace(coalesce(field_7, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field_7,
    regexp_replace(coalesce(amount, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount,
    regexp_replace(coalesce(category, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
  FROM trade_records
), v AS (
  SELECT *, lower(country) AS country_key, lower(flow) AS flow_key,
    CASE WHEN regexp_full_match(price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(price, '[fFdD]$', '') AS DOUBLE) END AS price_num,
    CASE WHEN regexp_full_match(amount, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(amount, '[fFdD]$', '') AS DOUBLE) END AS amount_num
  FROM r
)
SELECT country, year,
  CASE WHEN bool_or(isnan(amount_num)) THEN 'NaN'::DOUBLE ELSE min(amount_num) END AS min_amount,
  CASE WHEN bool_or(isnan(amount_num)) THEN 'NaN'::DOUBLE ELSE max(amount_num) END AS max_amount
FROM v WHERE country <> '' AND year <> '' AND amount_num IS NOT NULL GROUP BY country, year
