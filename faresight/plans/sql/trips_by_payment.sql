SELECT PaymentType, count(*) AS trips FROM canonical_trips GROUP BY PaymentType
