-- Records of each reported month that have arrived, and that will have in the end.
WITH firsts AS (
  SELECT * FROM trade_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at, batch_id) = 1
), r AS (
  SELECT year(reported_at) * 12 + month(reported_at) AS m, year(loaded_at) * 12 + month(loaded_at) AS loaded
  FROM firsts WHERE loaded_at >= reported_at
), span AS (
  SELECT min(loaded) AS a, max(loaded) AS z FROM r
), growth AS (
  SELECT d, count(*) FILTER (WHERE loaded - m <= d) AS upto, count(*) FILTER (WHERE loaded - m <= d - 1) AS before
  FROM span, r, (SELECT unnest(range(1, 1000)) AS d) WHERE d <= z - a AND m BETWEEN a AND z - d
  GROUP BY d
), months AS (
  SELECT m, count(*) AS n_loaded FROM r, span WHERE m >= a GROUP BY m
)
SELECT make_date((m - 1) // 12, (m - 1) % 12 + 1, 1) AS month, n_loaded,
  n_loaded * coalesce((SELECT product(CASE WHEN before = 0 THEN 1 ELSE upto / before END) FROM growth, span WHERE d > z - m), 1) AS n_expected
FROM months
