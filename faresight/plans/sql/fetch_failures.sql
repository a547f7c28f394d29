-- Files whose latest fetch attempt landed no real data, with the first failing reason.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, attempt_id DESC) AS rn
  FROM landed_files
), checked AS (
  SELECT file_path, attempt_id, http_status,
    CASE WHEN http_status IS NULL THEN 'no_response'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN starts_with(header_line, '<') THEN 'error_page'
         WHEN size_bytes = 0 OR header_line IS NULL THEN 'empty' END AS reason
  FROM ranked WHERE rn = 1
)
SELECT * FROM checked WHERE reason IS NOT NULL
