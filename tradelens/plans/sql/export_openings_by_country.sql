-- Codes that countries don't specialise in exporting yet, by how closely they are related to those they do.
WITH latest AS (
  SELECT * FROM trade_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), texts AS (
  SELECT lower(regexp_replace(coalesce(country, ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g')) AS country_key,
    lower(regexp_replace(coalesce(field_2, ''), '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g')) AS code_key,
    regexp_replace(coalesce(flow, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS flow,
    regexp_replace(coalesce(price, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price
  FROM latest
), numbers AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(price, '[fFdD]$', '') AS DOUBLE) END AS price)
  FROM texts WHERE lower(flow) = 'export' AND country_key <> '' AND code_key <> ''
), pair AS (
  SELECT country_key, code_key, sum(price) AS v FROM numbers WHERE price > 0 AND isfinite(price) GROUP BY ALL
), special AS (
  SELECT country_key, code_key FROM pair
  QUALIFY v / sum(v) OVER (PARTITION BY country_key) >= sum(v) OVER (PARTITION BY code_key) / sum(v) OVER () * (1 - 1e-9)
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY code_key) AS n FROM special
), related AS (
  SELECT a.code_key, b.code_key AS other, count(*) / greatest(a.n, b.n) AS r
  FROM sized a JOIN sized b ON a.country_key = b.country_key AND a.code_key <> b.code_key GROUP BY a.code_key, b.code_key, a.n, b.n
), total AS (
  SELECT code_key, sum(r) AS total FROM related GROUP BY code_key
)
SELECT s.country_key, r.code_key, sum(r.r) / any_value(t.total) AS density
FROM related r JOIN special s ON s.code_key = r.other JOIN total t ON t.code_key = r.code_key
WHERE NOT EXISTS (SELECT 1 FROM special x WHERE x.country_key = s.country_key AND x.code_key = r.code_key)
GROUP BY s.country_key, r.code_key
