-- Partitions holding two or more live files under 1 GiB, with what rewriting them would touch.
WITH live AS (
  SELECT a.* FROM table_files a
  WHERE a.action = 'add'
    AND NOT EXISTS (SELECT 1 FROM table_files r WHERE r.action = 'remove' AND r.file_path = a.file_path)
)
SELECT year, month, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
  CASE WHEN count(*) FILTER (WHERE record_count IS NULL) = 0 THEN CAST(sum(record_count) AS BIGINT) END AS records
FROM live WHERE size_bytes < 1073741824
GROUP BY year, month HAVING count(*) >= 2
