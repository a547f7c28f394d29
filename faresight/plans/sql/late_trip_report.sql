SELECT year, month, count(*) AS trips,
       count(*) FILTER (WHERE PickupDateTime < make_timestamp(year, month, 1, 0, 0, 0)) AS early,
       count(*) FILTER (WHERE PickupDateTime >= make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS late,
       count(*) FILTER (WHERE PickupDateTime IS NULL) AS no_time
FROM canonical_trips GROUP BY year, month
