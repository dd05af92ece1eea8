-- Files delivered more than 30 days after their period.
WITH p AS (
  SELECT file_id, file_name, delivered_at,
    try_strptime(nullif(regexp_extract(file_name, 'tx_([0-9]{8})', 1), ''), '%Y%m%d') AS period
  FROM trade_files
)
SELECT file_id, file_name, CAST(floor((epoch_us(delivered_at) - epoch_us(period)) / 86400000000) AS BIGINT) AS delay_days
FROM p WHERE period IS NOT NULL AND epoch_us(delivered_at) - epoch_us(period) > 30 * 86400000000::BIGINT
