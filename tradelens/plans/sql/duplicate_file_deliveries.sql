-- Files repeating an earlier file exactly, with the original.
WITH content AS (
  SELECT file_id, string_agg(line_no || ':' || length(line) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM trade_lines GROUP BY file_id
), g AS (
  SELECT c.file_id, c.body, f.delivered_at,
    first_value(c.file_id) OVER (PARTITION BY c.body ORDER BY f.delivered_at, c.file_id) AS original_file_id
  FROM content c JOIN trade_files f USING (file_id)
)
SELECT file_id, original_file_id FROM g WHERE file_id <> original_file_id
