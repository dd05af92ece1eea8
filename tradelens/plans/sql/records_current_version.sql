-- Latest version of each record.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) AS rn FROM trade_records) WHERE rn = 1
