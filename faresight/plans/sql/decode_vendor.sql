-- Canonical vendor of every distinct raw vendor value per era: passed through in A and B, decoded in C.
WITH raw AS (
  SELECT 'A' AS era, vendor_name AS raw FROM trips_legacy
  UNION ALL SELECT 'B', VendorID FROM trips_tpep
  UNION ALL SELECT 'C', VendorID FROM trips_zoned
)
SELECT era, raw,
  CASE WHEN era = 'C' THEN (CASE CASE WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(raw) AS DOUBLE)) AS INTEGER) END WHEN 1 THEN 'CMT' WHEN 2 THEN 'Verifone' END) ELSE raw END AS Vendor,
  count(*) AS trips
FROM raw GROUP BY era, raw
