-- Canonical trips with the wall-clock pickup hour and weekday (Sunday 1 to Saturday 7).
SELECT *, CAST(hour(PickupDateTime) AS INTEGER) AS PickupHour,
          CAST(dayofweek(PickupDateTime) + 1 AS INTEGER) AS PickupDayOfWeek
FROM canonical_trips
