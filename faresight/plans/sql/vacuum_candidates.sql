-- Objects a clean-up at 2018-05-25 00:00:00 with 168-hour retention would delete, and why.
WITH state AS (
  SELECT file_path, bool_or(action = 'add') AS added,
         max(committed_at) FILTER (WHERE action = 'remove') AS removed_at
  FROM table_files GROUP BY file_path
), objs AS (
  SELECT object_path, size_bytes, modified_at,
         substr(object_path, length('file:/data/warehouse/trips/') + 1) AS rel
  FROM storage_objects WHERE starts_with(object_path, 'file:/data/warehouse/trips/')
), judged AS (
  SELECT o.object_path, o.size_bytes,
    CASE WHEN coalesce(s.added, false) AND s.removed_at IS NULL THEN NULL
         WHEN s.file_path IS NOT NULL AND s.removed_at IS NOT NULL
              AND s.removed_at <= TIMESTAMP '2018-05-25 00:00:00' - INTERVAL 168 HOUR THEN 'removed'
         WHEN s.file_path IS NULL AND o.modified_at <= TIMESTAMP '2018-05-25 00:00:00' - INTERVAL 168 HOUR THEN 'untracked'
    END AS reason
  FROM objs o LEFT JOIN state s ON s.file_path = o.rel
  WHERE NOT regexp_matches(o.rel, '(^|/)[_.]')
)
SELECT * FROM judged WHERE reason IS NOT NULL
