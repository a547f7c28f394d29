SELECT PaymentType, count(*) AS trips, avg(TipAmount) AS avg_tip,
       avg(CASE WHEN FareAmount > 0 THEN TipAmount / FareAmount END) AS avg_tip_ratio
FROM canonical_trips GROUP BY PaymentType
