-- Live files of the log whose object under the table root is absent from the storage listing.
WITH live AS (
  SELECT a.file_path FROM table_files a
  WHERE a.action = 'add'
    AND NOT EXISTS (SELECT 1 FROM table_files r WHERE r.action = 'remove' AND r.file_path = a.file_path)
)
SELECT file_path, 'file:/data/warehouse/trips/' || file_path AS object_path
FROM live
WHERE NOT EXISTS (SELECT 1 FROM storage_objects o WHERE o.object_path = 'file:/data/warehouse/trips/' || live.file_path)
