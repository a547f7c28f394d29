-- Header status of every file whose latest attempt returned data: ok, reordered or mismatch.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, attempt_id DESC) AS rn
  FROM landed_files
), latest AS (
  SELECT file_path, header_line,
    CASE WHEN year * 100 + month <= 201412 THEN 'A' WHEN year * 100 + month <= 201606 THEN 'B'
         WHEN year * 100 + month <= 201612 THEN 'C' ELSE 'D' END AS era
  FROM ranked WHERE rn = 1 AND http_status = 200 AND header_line IS NOT NULL
), named AS (
  SELECT file_path, era,
    string_split(lower(regexp_replace(header_line, '^' || chr(65279), '')), ',') AS names,
    CASE era
      WHEN 'A' THEN ['vendor_name', 'trip_pickup_datetime', 'trip_dropoff_datetime', 'passenger_count', 'trip_distance',
                     'start_lon', 'start_lat', 'rate_code', 'store_and_forward', 'end_lon', 'end_lat', 'payment_type',
                     'fare_amt', 'surcharge', 'mta_tax', 'tip_amt', 'tolls_amt', 'total_amt']
      WHEN 'B' THEN ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
                     'pickup_longitude', 'pickup_latitude', 'ratecodeid', 'store_and_fwd_flag', 'dropoff_longitude',
                     'dropoff_latitude', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
                     'tolls_amount', 'improvement_surcharge', 'total_amount']
      ELSE ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount',
            'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount']
    END AS expected
  FROM latest
)
SELECT file_path, era,
  CASE WHEN names = expected THEN 'ok' WHEN list_sort(names) = list_sort(expected) THEN 'reordered' ELSE 'mismatch' END AS status
FROM named
