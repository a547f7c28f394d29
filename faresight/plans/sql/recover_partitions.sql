-- Partition folders of the trips table that hold data files, as a partition repair registers them.
WITH files AS (
  SELECT substr(object_path, length('file:/data/warehouse/trips/') + 1) AS rel, size_bytes
  FROM storage_objects WHERE starts_with(object_path, 'file:/data/warehouse/trips/')
)
SELECT TRY_CAST(regexp_extract(rel, '^year=([+-]?[0-9]+)/', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(rel, '/month=([+-]?[0-9]+)/', 1) AS INTEGER) AS month,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM files
WHERE regexp_full_match(rel, 'year=([+-]?[0-9]+)/month=([+-]?[0-9]+)/[^/_.][^/]*[.]parquet')
GROUP BY 1, 2
