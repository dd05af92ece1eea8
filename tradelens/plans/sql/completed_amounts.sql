-- Quantity of each record, filled in from the typical unit value of comparable records where it is missing.
WITH latest AS (
  SELECT * FROM trade_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), texts AS (
  SELECT record_id, lower(regexp_replace(coalesce(field_2, ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g')) AS code,
    lower(regexp_replace(coalesce(field_7, ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g')) AS unit,
    lower(regexp_replace(coalesce(flow, ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g')) AS flow,
    lower(regexp_replace(coalesce(year, ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g')) AS year,
    lower(regexp_replace(coalesce(category, ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g')) AS category,
    regexp_replace(coalesce(price, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price,
    regexp_replace(coalesce(amount, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount
  FROM latest
), numbers AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(price, '[fFdD]$', '') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(amount, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(amount, '[fFdD]$', '') AS DOUBLE) END AS amount)
  FROM texts
), r AS (
  SELECT * REPLACE (CASE WHEN price > 0 AND isfinite(price) THEN price END AS price, CASE WHEN amount > 0 AND isfinite(amount) THEN amount END AS amount)
  FROM numbers
), known AS (
  SELECT *, price / amount AS u FROM r WHERE price IS NOT NULL AND amount IS NOT NULL AND unit <> ''
), by_year AS (
  SELECT code, unit, flow, year, median(u) AS u FROM known WHERE code <> '' AND flow <> '' AND year <> '' GROUP BY ALL HAVING count(*) >= 5
), by_code AS (
  SELECT code, unit, median(u) AS u FROM known WHERE code <> '' GROUP BY ALL HAVING count(*) >= 5
), by_category AS (
  SELECT category, unit, median(u) AS u FROM known WHERE category <> '' GROUP BY ALL HAVING count(*) >= 5
)
SELECT record_id, coalesce(amount, price / coalesce(y.u, c.u, g.u)) AS amount,
  CASE WHEN amount IS NOT NULL THEN 'reported' WHEN price IS NULL THEN NULL WHEN y.u IS NOT NULL THEN 'year'
    WHEN c.u IS NOT NULL THEN 'code' WHEN g.u IS NOT NULL THEN 'category' END AS basis
FROM r LEFT JOIN by_year y USING (code, unit, flow, year) LEFT JOIN by_code c USING (code, unit) LEFT JOIN by_category g USING (category, unit)
