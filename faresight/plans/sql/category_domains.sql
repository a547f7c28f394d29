SELECT 'RateCode' AS category, RateCode AS value, count(*) AS trips FROM canonical_trips GROUP BY RateCode
UNION ALL
SELECT 'PaymentType', PaymentType, count(*) FROM canonical_trips GROUP BY PaymentType
