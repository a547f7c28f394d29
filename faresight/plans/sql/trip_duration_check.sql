-- Per folder month: trips with both times, drop-offs before pickups, and mean minutes of the others.
WITH timed AS (
  SELECT year, month, date_diff('second', PickupDateTime, DropOffDateTime) AS seconds FROM canonical_trips
)
SELECT year, month, count(seconds) AS timed,
  count(*) FILTER (WHERE seconds < 0) AS negative,
  avg(CASE WHEN seconds >= 0 THEN seconds / 60.0 END) AS avg_minutes
FROM timed GROUP BY year, month
