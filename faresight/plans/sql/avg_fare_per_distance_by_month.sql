SELECT year, month, count(FareAmount / NULLIF(TripDistance, 0)) AS ratios,
       avg(FareAmount / NULLIF(TripDistance, 0)) AS avg_fare_per_distance
FROM canonical_trips GROUP BY year, month
