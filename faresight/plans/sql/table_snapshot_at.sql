-- Files of the trips table as of 2018-03-15 00:00:00: only commits at or before that moment apply.
WITH applied AS (SELECT * FROM table_files WHERE committed_at <= TIMESTAMP '2018-03-15 00:00:00')
SELECT a.file_path, a.year, a.month, a.size_bytes
FROM applied a
WHERE a.action = 'add'
  AND NOT EXISTS (SELECT 1 FROM applied r WHERE r.action = 'remove' AND r.file_path = a.file_path)
