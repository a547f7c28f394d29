SELECT year, month, lon, lat, trips FROM (
  SELECT year, month,
         CAST(round(CAST(CAST(PickupLongitude AS VARCHAR) AS DECIMAL(18, 8)), 4) AS DOUBLE) AS lon,
         CAST(round(CAST(CAST(PickupLatitude AS VARCHAR) AS DECIMAL(18, 8)), 4) AS DOUBLE) AS lat,
         count(*) AS trips
  FROM canonical_trips
  WHERE PickupLongitude IS NOT NULL AND PickupLatitude IS NOT NULL
  GROUP BY 1, 2, 3, 4
) WHERE lon BETWEEN -74.259090 AND -73.9 AND lat BETWEEN 40.477399 AND 40.917577 AND trips > 5
