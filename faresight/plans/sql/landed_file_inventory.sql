-- Latest fetch attempt of every landed file (latest time, then highest attempt id) and its attempt count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, attempt_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_path) AS attempts
  FROM landed_files
)
SELECT file_path, attempt_id, year, month, http_status, size_bytes, landed_at, attempts FROM ranked WHERE rn = 1
