-- Model rows: seven numeric features (label indexes fitted on all trips) and the tip label.
WITH pairs AS (
  SELECT 'RateCode' AS feature, RateCode AS value FROM canonical_trips
  UNION ALL SELECT 'PaymentType', PaymentType FROM canonical_trips
), counts AS (
  SELECT feature, value, count(*) AS trips FROM pairs WHERE value IS NOT NULL GROUP BY feature, value
), idx AS (
  SELECT feature, value,
    CAST(row_number() OVER (PARTITION BY feature ORDER BY trips DESC, value ASC) - 1 AS DOUBLE) AS idx
  FROM counts
), complete AS (
  SELECT * FROM canonical_trips
  WHERE PickupDateTime IS NOT NULL AND FareAmount IS NOT NULL AND NOT isnan(FareAmount)
    AND PassengerCount IS NOT NULL AND TripDistance IS NOT NULL AND NOT isnan(TripDistance)
    AND TipAmount IS NOT NULL AND NOT isnan(TipAmount)
), rows AS (
  SELECT CAST(hour(PickupDateTime) AS INTEGER) AS PickupHour,
    CAST(dayofweek(PickupDateTime) + 1 AS INTEGER) AS PickupDayOfWeek,
    FareAmount, PassengerCount, TripDistance, r.idx AS RateCodeIndex, p.idx AS PaymentTypeIndex, TipAmount
  FROM complete c
  JOIN idx r ON r.feature = 'RateCode' AND r.value = c.RateCode
  JOIN idx p ON p.feature = 'PaymentType' AND p.value = c.PaymentType
)
SELECT PickupHour, PickupDayOfWeek, FareAmount, PassengerCount, TripDistance, RateCodeIndex, PaymentTypeIndex,
  [CAST(PickupHour AS DOUBLE), CAST(PickupDayOfWeek AS DOUBLE), FareAmount, CAST(PassengerCount AS DOUBLE),
   TripDistance, RateCodeIndex, PaymentTypeIndex] AS features,
  TipAmount
FROM rows
