SELECT CAST(dayofweek(PickupDateTime) + 1 AS INTEGER) AS PickupDayOfWeek, CAST(hour(PickupDateTime) AS INTEGER) AS PickupHour,
       count(*) AS trips, avg(FareAmount) AS avg_fare, avg(TipAmount) AS avg_tip
FROM canonical_trips GROUP BY 1, 2
