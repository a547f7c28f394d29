-- Borough and zone of every distinct raw pickup and drop-off id, one row per matching zone row.
WITH ids AS (
  SELECT 'pickup' AS role, PULocationID AS raw FROM trips_zoned
  UNION ALL SELECT 'dropoff', DOLocationID FROM trips_zoned
), counts AS (
  SELECT role, raw, count(*) AS trips FROM ids GROUP BY role, raw
)
SELECT c.role, c.raw, z.Borough, z.Zone, c.trips
FROM counts c LEFT JOIN taxi_zones z ON z.LocationID = CASE WHEN regexp_full_match(trim(c.raw), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(c.raw) AS DOUBLE)) AS INTEGER) END
