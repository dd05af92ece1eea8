-- Declared against received line counts per file.
SELECT f.file_id, f.declared_lines, coalesce(n.n, 0) AS actual_lines,
  CASE WHEN coalesce(n.n, 0) = 0 THEN 'empty' WHEN f.declared_lines IS NULL THEN 'undeclared'
    WHEN f.declared_lines = coalesce(n.n, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM trade_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM trade_lines GROUP BY file_id) n USING (file_id)
