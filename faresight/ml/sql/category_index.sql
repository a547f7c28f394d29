-- Index of every RateCode and PaymentType label: rank by descending trip count, ties by label.
WITH pairs AS (
  SELECT 'RateCode' AS feature, RateCode AS value FROM canonical_trips
  UNION ALL SELECT 'PaymentType', PaymentType FROM canonical_trips
), counts AS (
  SELECT feature, value, count(*) AS trips FROM pairs WHERE value IS NOT NULL GROUP BY feature, value
)
SELECT feature, value, trips,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY trips DESC, value ASC) - 1 AS DOUBLE) AS idx
FROM counts
