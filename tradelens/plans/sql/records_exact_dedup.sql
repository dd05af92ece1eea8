-- Distinct rows of the feed.
SELECT DISTINCT * FROM trade_records
