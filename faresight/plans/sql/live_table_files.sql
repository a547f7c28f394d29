-- Live files of the trips table: added and never removed, with the attributes of their add row.
SELECT a.file_path, a.year, a.month, a.size_bytes, a.record_count, a.version AS added_version
FROM table_files a
WHERE a.action = 'add'
  AND NOT EXISTS (SELECT 1 FROM table_files r WHERE r.action = 'remove' AND r.file_path = a.file_path)
