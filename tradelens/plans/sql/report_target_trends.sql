-- Yearly mean price series around the requested year, for requests that ask for a trend.
WITH request AS (
  SELECT target_id, lower(regexp_replace(coalesce(country, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS country_key, regexp_replace(coalesce(year, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
    CASE WHEN flow IS NOT NULL THEN lower(regexp_replace(coalesce(flow, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS flow_key, years_before, years_after
  FROM report_targets JOIN report_trends USING (target_id)
), texts AS (
  SELECT lower(regexp_replace(coalesce(country, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS country_key, lower(regexp_replace(coalesce(flow, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS flow_key, regexp_replace(coalesce(year, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year, regexp_replace(coalesce(price, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price
  FROM trade_records
), r AS (
  SELECT country_key, flow_key, year::INT AS year, CASE WHEN regexp_full_match(price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(price, '[fFdD]$', '') AS DOUBLE) END AS price
  FROM texts WHERE regexp_full_match(year, '[0-9]{4}')
)
SELECT q.target_id, r.year, count(r.price) AS n_prices, sum(r.price) / count(r.price) AS avg_price
FROM (SELECT * REPLACE (year::INT AS year) FROM request WHERE regexp_full_match(year, '[0-9]{4}')) q
JOIN r ON r.country_key = q.country_key AND (q.flow_key IS NULL OR r.flow_key = q.flow_key)
  AND (q.years_before IS NULL OR r.year >= q.year - q.years_before) AND (q.years_after IS NULL OR r.year <= q.year + q.years_after)
WHERE r.price IS NOT NULL
GROUP BY q.target_id, r.year
