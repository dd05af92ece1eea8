-- Line texts repeated within a file after line 1.
SELECT file_id, line, count(*) AS n_copies, min(line_no) AS first_line_no FROM trade_lines
WHERE line_no > 1 AND length(line) > 0 GROUP BY file_id, line HAVING count(*) >= 2
