-- Payment label of every distinct raw payment value per era; era A upper-cases first.
WITH raw AS (
  SELECT 'A' AS era, payment_type AS raw FROM trips_legacy
  UNION ALL SELECT 'B', payment_type FROM trips_tpep
  UNION ALL SELECT 'C', payment_type FROM trips_zoned
)
SELECT era, raw,
  CASE CASE WHEN era = 'A' THEN upper(raw) ELSE raw END
    WHEN '1' THEN 'Credit card' WHEN 'CRE' THEN 'Credit card' WHEN 'CREDIT' THEN 'Credit card'
    WHEN '2' THEN 'Cash' WHEN 'CSH' THEN 'Cash' WHEN 'CASH' THEN 'Cash' WHEN 'CAS' THEN 'Cash'
    WHEN '3' THEN 'No charge' WHEN 'NOC' THEN 'No charge' WHEN 'NO' THEN 'No charge'
    WHEN '4' THEN 'Dispute' WHEN 'DIS' THEN 'Dispute' WHEN 'DISPUTE' THEN 'Dispute'
    WHEN '5' THEN 'Unknown' WHEN 'UNK' THEN 'Unknown' WHEN '6' THEN 'Voided trip' ELSE 'Unknown' END AS label,
  count(*) AS trips
FROM raw GROUP BY era, raw
