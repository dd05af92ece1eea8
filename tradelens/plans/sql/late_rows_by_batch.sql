-- Per load batch: rows, rows loaded more than 60 days after they were reported, longest delay in days.
SELECT batch_id, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(reported_at) > 60 * 86400000000::BIGINT) AS n_late,
  CAST(floor(max(epoch_us(loaded_at) - epoch_us(reported_at)) / 86400000000) AS BIGINT) AS max_delay_days
FROM trade_records GROUP BY batch_id
