-- Per country key and year: feed rows, delivered records and their difference.
WITH feed AS (
  SELECT lower(regexp_replace(coalesce(country, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS country_key,
    regexp_replace(coalesce(year, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
    regexp_replace(coalesce(country, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country
  FROM trade_records
), parts AS (
  SELECT string_split(line, ';') AS p FROM trade_lines WHERE line_no > 1
), lines AS (
  SELECT lower(regexp_replace(coalesce(p[1], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS country_key,
    regexp_replace(coalesce(p[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
    regexp_replace(coalesce(p[1], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country
  FROM parts
), f AS (
  SELECT country_key, year, count(*) AS n FROM feed WHERE country <> '' AND year <> '' GROUP BY ALL
), l AS (
  SELECT country_key, year, count(*) AS n FROM lines WHERE country <> '' AND year <> '' GROUP BY ALL
)
SELECT coalesce(f.country_key, l.country_key) AS country_key, coalesce(f.year, l.year) AS year,
  coalesce(f.n, 0) AS n_feed, coalesce(l.n, 0) AS n_lines, coalesce(f.n, 0) - coalesce(l.n, 0) AS difference
FROM f FULL OUTER JOIN l ON f.country_key = l.country_key AND f.year = l.year
