-- Groups of identical raw rows per era and folder month, and the copies beyond the first.
WITH copies AS (
  SELECT 'A' AS era, year, month, c FROM (SELECT *, count(*) AS c FROM trips_legacy GROUP BY ALL) WHERE c > 1
  UNION ALL
  SELECT 'B', year, month, c FROM (SELECT *, count(*) AS c FROM trips_tpep GROUP BY ALL) WHERE c > 1
  UNION ALL
  SELECT 'C', year, month, c FROM (SELECT *, count(*) AS c FROM trips_zoned GROUP BY ALL) WHERE c > 1
)
SELECT era, year, month, count(*) AS groups, CAST(sum(c - 1) AS BIGINT) AS extra_rows FROM copies GROUP BY era, year, month
