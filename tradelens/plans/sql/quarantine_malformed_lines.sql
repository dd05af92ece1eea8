-- Malformed lines after line 1 with their reason.
WITH c AS (
  SELECT file_id, line_no, line, string_split(line, ';') AS parts FROM trade_lines WHERE line_no > 1
), r AS (
  SELECT file_id, line_no, line,
    CASE WHEN length(line) = 0 THEN 'empty'
      WHEN list_bool_and(list_transform(parts, lambda x: regexp_replace(coalesce(x, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '')) THEN 'no_values'
      WHEN len(parts) < 10 THEN 'short' WHEN len(parts) > 10 THEN 'long' END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
