-- Raw rows with at least one value failing its canonical cast: failing columns and the row as text.
SELECT * FROM (
  SELECT 'A' AS era, year, month,
    list_sort(list_distinct([
      CASE WHEN Trip_Pickup_DateTime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Trip_Pickup_DateTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(Trip_Pickup_DateTime), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'Trip_Pickup_DateTime' END,
      CASE WHEN Trip_Dropoff_DateTime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Trip_Dropoff_DateTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(Trip_Dropoff_DateTime), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'Trip_Dropoff_DateTime' END,
      CASE WHEN passenger_count IS NOT NULL AND (CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END) IS NULL THEN 'passenger_count' END,
      CASE WHEN trip_distance IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END) IS NULL THEN 'trip_distance' END,
      CASE WHEN Start_Lon IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Start_Lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Start_Lon) AS DOUBLE) END) IS NULL THEN 'Start_Lon' END,
      CASE WHEN Start_Lat IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Start_Lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Start_Lat) AS DOUBLE) END) IS NULL THEN 'Start_Lat' END,
      CASE WHEN End_Lon IS NOT NULL AND (CASE WHEN regexp_full_match(trim(End_Lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(End_Lon) AS DOUBLE) END) IS NULL THEN 'End_Lon' END,
      CASE WHEN End_Lat IS NOT NULL AND (CASE WHEN regexp_full_match(trim(End_Lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(End_Lat) AS DOUBLE) END) IS NULL THEN 'End_Lat' END,
      CASE WHEN fare_amt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(fare_amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amt) AS DOUBLE) END) IS NULL THEN 'fare_amt' END,
      CASE WHEN surcharge IS NOT NULL AND (CASE WHEN regexp_full_match(trim(surcharge), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(surcharge) AS DOUBLE) END) IS NULL THEN 'surcharge' END,
      CASE WHEN mta_tax IS NOT NULL AND (CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END) IS NULL THEN 'mta_tax' END,
      CASE WHEN tip_amt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tip_amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amt) AS DOUBLE) END) IS NULL THEN 'tip_amt' END,
      CASE WHEN tolls_amt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tolls_amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amt) AS DOUBLE) END) IS NULL THEN 'tolls_amt' END,
      CASE WHEN total_amt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total_amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amt) AS DOUBLE) END) IS NULL THEN 'total_amt' END
    ])) AS bad_columns,
    concat_ws(',', coalesce(CAST(vendor_name AS VARCHAR), ''), coalesce(CAST(Trip_Pickup_DateTime AS VARCHAR), ''), coalesce(CAST(Trip_Dropoff_DateTime AS VARCHAR), ''), coalesce(CAST(passenger_count AS VARCHAR), ''), coalesce(CAST(trip_distance AS VARCHAR), ''), coalesce(CAST(Start_Lon AS VARCHAR), ''), coalesce(CAST(Start_Lat AS VARCHAR), ''), coalesce(CAST(rate_code AS VARCHAR), ''), coalesce(CAST(store_and_forward AS VARCHAR), ''), coalesce(CAST(End_Lon AS VARCHAR), ''), coalesce(CAST(End_Lat AS VARCHAR), ''), coalesce(CAST(payment_type AS VARCHAR), ''), coalesce(CAST(fare_amt AS VARCHAR), ''), coalesce(CAST(surcharge AS VARCHAR), ''), coalesce(CAST(mta_tax AS VARCHAR), ''), coalesce(CAST(tip_amt AS VARCHAR), ''), coalesce(CAST(tolls_amt AS VARCHAR), ''), coalesce(CAST(total_amt AS VARCHAR), ''), coalesce(CAST(year AS VARCHAR), ''), coalesce(CAST(month AS VARCHAR), '')) AS raw_row
  FROM trips_legacy
  UNION ALL
  SELECT 'B' AS era, year, month,
    list_sort(list_distinct([
      CASE WHEN tpep_pickup_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'tpep_pickup_datetime' END,
      CASE WHEN tpep_dropoff_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'tpep_dropoff_datetime' END,
      CASE WHEN passenger_count IS NOT NULL AND (CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END) IS NULL THEN 'passenger_count' END,
      CASE WHEN trip_distance IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END) IS NULL THEN 'trip_distance' END,
      CASE WHEN pickup_longitude IS NOT NULL AND (CASE WHEN regexp_full_match(trim(pickup_longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pickup_longitude) AS DOUBLE) END) IS NULL THEN 'pickup_longitude' END,
      CASE WHEN pickup_latitude IS NOT NULL AND (CASE WHEN regexp_full_match(trim(pickup_latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pickup_latitude) AS DOUBLE) END) IS NULL THEN 'pickup_latitude' END,
      CASE WHEN dropoff_longitude IS NOT NULL AND (CASE WHEN regexp_full_match(trim(dropoff_longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dropoff_longitude) AS DOUBLE) END) IS NULL THEN 'dropoff_longitude' END,
      CASE WHEN dropoff_latitude IS NOT NULL AND (CASE WHEN regexp_full_match(trim(dropoff_latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dropoff_latitude) AS DOUBLE) END) IS NULL THEN 'dropoff_latitude' END,
      CASE WHEN fare_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END) IS NULL THEN 'fare_amount' END,
      CASE WHEN extra IS NOT NULL AND (CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra) AS DOUBLE) END) IS NULL THEN 'extra' END,
      CASE WHEN mta_tax IS NOT NULL AND (CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END) IS NULL THEN 'mta_tax' END,
      CASE WHEN tip_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END) IS NULL THEN 'tip_amount' END,
      CASE WHEN tolls_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END) IS NULL THEN 'tolls_amount' END,
      CASE WHEN improvement_surcharge IS NOT NULL AND (CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END) IS NULL THEN 'improvement_surcharge' END,
      CASE WHEN total_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END) IS NULL THEN 'total_amount' END
    ])) AS bad_columns,
    concat_ws(',', coalesce(CAST(VendorID AS VARCHAR), ''), coalesce(CAST(tpep_pickup_datetime AS VARCHAR), ''), coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), ''), coalesce(CAST(passenger_count AS VARCHAR), ''), coalesce(CAST(trip_distance AS VARCHAR), ''), coalesce(CAST(pickup_longitude AS VARCHAR), ''), coalesce(CAST(pickup_latitude AS VARCHAR), ''), coalesce(CAST(RateCodeID AS VARCHAR), ''), coalesce(CAST(store_and_fwd_flag AS VARCHAR), ''), coalesce(CAST(dropoff_longitude AS VARCHAR), ''), coalesce(CAST(dropoff_latitude AS VARCHAR), ''), coalesce(CAST(payment_type AS VARCHAR), ''), coalesce(CAST(fare_amount AS VARCHAR), ''), coalesce(CAST(extra AS VARCHAR), ''), coalesce(CAST(mta_tax AS VARCHAR), ''), coalesce(CAST(tip_amount AS VARCHAR), ''), coalesce(CAST(tolls_amount AS VARCHAR), ''), coalesce(CAST(improvement_surcharge AS VARCHAR), ''), coalesce(CAST(total_amount AS VARCHAR), ''), coalesce(CAST(year AS VARCHAR), ''), coalesce(CAST(month AS VARCHAR), '')) AS raw_row
  FROM trips_tpep
  UNION ALL
  SELECT 'C' AS era, year, month,
    list_sort(list_distinct([
      CASE WHEN tpep_pickup_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'tpep_pickup_datetime' END,
      CASE WHEN tpep_dropoff_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'tpep_dropoff_datetime' END,
      CASE WHEN passenger_count IS NOT NULL AND (CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END) IS NULL THEN 'passenger_count' END,
      CASE WHEN trip_distance IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END) IS NULL THEN 'trip_distance' END,
      CASE WHEN fare_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END) IS NULL THEN 'fare_amount' END,
      CASE WHEN extra IS NOT NULL AND (CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra) AS DOUBLE) END) IS NULL THEN 'extra' END,
      CASE WHEN mta_tax IS NOT NULL AND (CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END) IS NULL THEN 'mta_tax' END,
      CASE WHEN tip_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END) IS NULL THEN 'tip_amount' END,
      CASE WHEN tolls_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END) IS NULL THEN 'tolls_amount' END,
      CASE WHEN improvement_surcharge IS NOT NULL AND (CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END) IS NULL THEN 'improvement_surcharge' END,
      CASE WHEN total_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END) IS NULL THEN 'total_amount' END
    ])) AS bad_columns,
    concat_ws(',', coalesce(CAST(VendorID AS VARCHAR), ''), coalesce(CAST(tpep_pickup_datetime AS VARCHAR), ''), coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), ''), coalesce(CAST(passenger_count AS VARCHAR), ''), coalesce(CAST(trip_distance AS VARCHAR), ''), coalesce(CAST(RateCodeID AS VARCHAR), ''), coalesce(CAST(store_and_fwd_flag AS VARCHAR), ''), coalesce(CAST(PULocationID AS VARCHAR), ''), coalesce(CAST(DOLocationID AS VARCHAR), ''), coalesce(CAST(payment_type AS VARCHAR), ''), coalesce(CAST(fare_amount AS VARCHAR), ''), coalesce(CAST(extra AS VARCHAR), ''), coalesce(CAST(mta_tax AS VARCHAR), ''), coalesce(CAST(tip_amount AS VARCHAR), ''), coalesce(CAST(tolls_amount AS VARCHAR), ''), coalesce(CAST(improvement_surcharge AS VARCHAR), ''), coalesce(CAST(total_amount AS VARCHAR), ''), coalesce(CAST(year AS VARCHAR), ''), coalesce(CAST(month AS VARCHAR), '')) AS raw_row
  FROM trips_zoned
) WHERE len(bad_columns) > 0
