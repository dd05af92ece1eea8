-- Ten raw fields of each non-empty delivered line after the first of its file.
WITH body AS (
  SELECT file_id, line_no, string_split(line, ';') AS parts
  FROM trade_lines WHERE line_no > 1 AND length(line) > 0
)
SELECT file_id, line_no, CAST(len(parts) AS INTEGER) AS n_fields,
  nullif(parts[1], '') AS country, nullif(parts[2], '') AS year, nullif(parts[3], '') AS field_2,
  nullif(parts[4], '') AS field_3, nullif(parts[5], '') AS flow, nullif(parts[6], '') AS price,
  nullif(parts[7], '') AS field_6, nullif(parts[8], '') AS field_7, nullif(parts[9], '') AS amount,
  nullif(parts[10], '') AS category
FROM body
