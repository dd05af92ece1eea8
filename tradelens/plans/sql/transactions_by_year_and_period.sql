-- Per delivery month and year text: lines and the change from the previous delivery month with that year.
WITH periods AS (
  SELECT file_id, date_trunc('month', try_strptime(nullif(regexp_extract(file_name, 'tx_([0-9]{8})', 1), ''), '%Y%m%d'))::DATE AS period
  FROM trade_files
), years AS (
  SELECT file_id, regexp_replace(coalesce(string_split(line, ';')[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year
  FROM trade_lines WHERE line_no > 1
), counts AS (
  SELECT p.period, y.year, count(*) AS n_transactions
  FROM years y JOIN periods p USING (file_id)
  WHERE y.year <> '' GROUP BY p.period, y.year
)
SELECT period, year, n_transactions,
  lag(period) OVER (PARTITION BY year, period IS NULL ORDER BY period) AS previous_period,
  n_transactions - lag(n_transactions) OVER (PARTITION BY year, period IS NULL ORDER BY period) AS change
FROM counts
