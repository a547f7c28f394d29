-- Model input rows of the valid what-if submissions, placed in the week starting Sunday 1 April 2018.
WITH valid AS (
  SELECT * FROM whatif_requests
  WHERE coalesce(regexp_full_match(time_of_day, '[0-9]+') AND TRY_CAST(time_of_day AS INTEGER) BETWEEN 0 AND 23, false)
    AND coalesce(day_of_week IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'), false)
    AND coalesce(regexp_full_match(passengers, '[+-]?[0-9]+') AND TRY_CAST(passengers AS INTEGER) IS NOT NULL, false)
    AND coalesce(regexp_full_match(trim(fare_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
    AND coalesce(regexp_full_match(trim(distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
), numbered AS (
  SELECT *, CAST(time_of_day AS INTEGER) AS h,
    CASE day_of_week WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3 WHEN 'Wednesday' THEN 4
      WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END AS d
  FROM valid
)
SELECT request_id, session_id, make_timestamp(2018, 4, d, h, 0, 0) AS PickupDateTime,
  h AS PickupHour, d AS PickupDayOfWeek,
  TRY_CAST(trunc(TRY_CAST(trim(passengers) AS DOUBLE)) AS INTEGER) AS PassengerCount,
  TRY_CAST(trim(distance) AS DOUBLE) AS TripDistance,
  TRY_CAST(trim(fare_amount) AS DOUBLE) AS FareAmount,
  'Standard rate' AS RateCode, payment_type AS PaymentType
FROM numbered
