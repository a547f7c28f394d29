-- Schema era of every landed file by the folder month of its latest attempt.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, attempt_id DESC) AS rn
  FROM landed_files
)
SELECT file_path, year, month,
  CASE WHEN year * 100 + month <= 201412 THEN 'A' WHEN year * 100 + month <= 201606 THEN 'B'
       WHEN year * 100 + month <= 201612 THEN 'C' ELSE 'D' END AS era
FROM ranked WHERE rn = 1
