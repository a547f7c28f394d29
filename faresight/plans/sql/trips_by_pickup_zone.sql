SELECT PickupBorough, PickupZone, count(*) AS trips FROM canonical_trips
WHERE year * 100 + month >= 201607 GROUP BY PickupBorough, PickupZone
