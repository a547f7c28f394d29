-- Location ids listed more than once in the zone dimension, with their distinct zone names.
SELECT LocationID, count(*) AS rows,
  coalesce(list_sort(list_distinct(list(Zone) FILTER (WHERE Zone IS NOT NULL))), []::VARCHAR[]) AS zones
FROM taxi_zones GROUP BY LocationID HAVING count(*) > 1
