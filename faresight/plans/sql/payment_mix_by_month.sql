SELECT year, month, PaymentType, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM canonical_trips GROUP BY year, month, PaymentType
