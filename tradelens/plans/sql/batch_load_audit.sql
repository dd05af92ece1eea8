-- Rows, records, repeats and revisions per batch.
WITH b AS (SELECT batch_id, min(loaded_at) AS first_loaded_at, count(*) AS n_rows FROM trade_records GROUP BY batch_id),
rv AS (SELECT DISTINCT record_id, batch_id FROM trade_records),
x AS (SELECT rv.record_id, rv.batch_id, b.first_loaded_at, min((b.first_loaded_at, rv.batch_id)) OVER (PARTITION BY rv.record_id) AS earliest FROM rv JOIN b USING (batch_id))
SELECT b.batch_id, b.first_loaded_at, b.n_rows, count(*) AS n_records, b.n_rows - count(*) AS n_repeats, count(*) FILTER (WHERE (x.first_loaded_at, x.batch_id) > x.earliest) AS n_revisions
FROM b JOIN x USING (batch_id) GROUP BY b.batch_id, b.first_loaded_at, b.n_rows
