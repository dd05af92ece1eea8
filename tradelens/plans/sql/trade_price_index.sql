-- Yearly price index of exports and of imports, chained over items of neighbouring years.
WITH RECURSIVE latest AS (
  SELECT * FROM trade_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), texts AS (
  SELECT lower(regexp_replace(coalesce(flow, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS flow_key, regexp_replace(coalesce(year, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year, regexp_replace(coalesce(field_2, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code, regexp_replace(coalesce(field_7, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS unit,
    regexp_replace(coalesce(price, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price, regexp_replace(coalesce(amount, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount
  FROM latest
), r AS (
  SELECT flow_key, code, unit, year::INT AS year,
    CASE WHEN regexp_full_match(price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(price, '[fFdD]$', '') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(amount, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(amount, '[fFdD]$', '') AS DOUBLE) END AS amount
  FROM texts WHERE flow_key IN ('export', 'import') AND regexp_full_match(year, '[0-9]{4}') AND code <> ''
), item AS (
  SELECT flow_key, code, unit, year, sum(amount) AS q, sum(price) / sum(amount) AS u
  FROM r WHERE price > 0 AND isfinite(price) AND amount > 0 AND isfinite(amount)
  GROUP BY ALL
), by_year AS (
  SELECT b.flow_key, b.year, count(a.q) AS n_items,
    sqrt(sum(b.u * a.q) / sum(a.u * a.q) * (sum(b.u * b.q) FILTER (WHERE a.q IS NOT NULL) / sum(a.u * b.q))) AS price_change
  FROM item b LEFT JOIN item a ON a.flow_key = b.flow_key AND a.code = b.code AND a.unit = b.unit AND a.year = b.year - 1
  GROUP BY b.flow_key, b.year
), chain AS (
  SELECT flow_key, year, n_items, price_change, year AS base_year, 100.0::DOUBLE AS price_index FROM by_year WHERE price_change IS NULL
  UNION ALL
  SELECT b.flow_key, b.year, b.n_items, b.price_change, c.base_year, c.price_index * b.price_change
  FROM chain c JOIN by_year b ON b.flow_key = c.flow_key AND b.year = c.year + 1 AND b.price_change IS NOT NULL
)
SELECT * FROM chain
