-- Zoned-era pickups per hour of pickup time and pickup zone (one row per pickup and drop-off zone
-- match, as in the canonical trips); trips without a valid pickup time are left out.
WITH zoned AS (
  SELECT
    CASE WHEN regexp_full_match(trim(z.tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(trim(z.tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END AS PickupDateTime,
    pz.Borough AS PickupBorough, pz.Zone AS PickupZone
  FROM trips_zoned z
  LEFT JOIN taxi_zones pz ON pz.LocationID = CASE WHEN regexp_full_match(trim(z.PULocationID), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(z.PULocationID) AS DOUBLE)) AS INTEGER) END
  LEFT JOIN taxi_zones dz ON dz.LocationID = CASE WHEN regexp_full_match(trim(z.DOLocationID), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(z.DOLocationID) AS DOUBLE)) AS INTEGER) END
)
SELECT date_trunc('hour', PickupDateTime) AS window_start, PickupBorough, PickupZone, count(*) AS trips
FROM zoned WHERE PickupDateTime IS NOT NULL
GROUP BY 1, 2, 3
