SELECT PickupBorough, DropOffBorough, count(*) AS trips, avg(FareAmount) AS avg_fare, avg(TipAmount) AS avg_tip
FROM canonical_trips WHERE year * 100 + month >= 201607 GROUP BY PickupBorough, DropOffBorough
