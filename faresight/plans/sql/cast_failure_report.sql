-- Non-empty raw values per era and column that fail their canonical cast, with the smallest one.
SELECT era, column_name, count(*) AS failures, min(value) AS example FROM (
  SELECT 'A' AS era, 'Trip_Pickup_DateTime' AS column_name, Trip_Pickup_DateTime AS value FROM trips_legacy
  WHERE Trip_Pickup_DateTime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Trip_Pickup_DateTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(Trip_Pickup_DateTime), '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'Trip_Dropoff_DateTime' AS column_name, Trip_Dropoff_DateTime AS value FROM trips_legacy
  WHERE Trip_Dropoff_DateTime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Trip_Dropoff_DateTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(Trip_Dropoff_DateTime), '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'passenger_count' AS column_name, passenger_count AS value FROM trips_legacy
  WHERE passenger_count IS NOT NULL AND (CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'trip_distance' AS column_name, trip_distance AS value FROM trips_legacy
  WHERE trip_distance IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'Start_Lon' AS column_name, Start_Lon AS value FROM trips_legacy
  WHERE Start_Lon IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Start_Lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Start_Lon) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'Start_Lat' AS column_name, Start_Lat AS value FROM trips_legacy
  WHERE Start_Lat IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Start_Lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Start_Lat) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'End_Lon' AS column_name, End_Lon AS value FROM trips_legacy
  WHERE End_Lon IS NOT NULL AND (CASE WHEN regexp_full_match(trim(End_Lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(End_Lon) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'End_Lat' AS column_name, End_Lat AS value FROM trips_legacy
  WHERE End_Lat IS NOT NULL AND (CASE WHEN regexp_full_match(trim(End_Lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(End_Lat) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'fare_amt' AS column_name, fare_amt AS value FROM trips_legacy
  WHERE fare_amt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(fare_amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amt) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'surcharge' AS column_name, surcharge AS value FROM trips_legacy
  WHERE surcharge IS NOT NULL AND (CASE WHEN regexp_full_match(trim(surcharge), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(surcharge) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'mta_tax' AS column_name, mta_tax AS value FROM trips_legacy
  WHERE mta_tax IS NOT NULL AND (CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'tip_amt' AS column_name, tip_amt AS value FROM trips_legacy
  WHERE tip_amt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tip_amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amt) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'tolls_amt' AS column_name, tolls_amt AS value FROM trips_legacy
  WHERE tolls_amt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tolls_amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amt) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'A' AS era, 'total_amt' AS column_name, total_amt AS value FROM trips_legacy
  WHERE total_amt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total_amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amt) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'tpep_pickup_datetime' AS column_name, tpep_pickup_datetime AS value FROM trips_tpep
  WHERE tpep_pickup_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'tpep_dropoff_datetime' AS column_name, tpep_dropoff_datetime AS value FROM trips_tpep
  WHERE tpep_dropoff_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'passenger_count' AS column_name, passenger_count AS value FROM trips_tpep
  WHERE passenger_count IS NOT NULL AND (CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'trip_distance' AS column_name, trip_distance AS value FROM trips_tpep
  WHERE trip_distance IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'pickup_longitude' AS column_name, pickup_longitude AS value FROM trips_tpep
  WHERE pickup_longitude IS NOT NULL AND (CASE WHEN regexp_full_match(trim(pickup_longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pickup_longitude) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'pickup_latitude' AS column_name, pickup_latitude AS value FROM trips_tpep
  WHERE pickup_latitude IS NOT NULL AND (CASE WHEN regexp_full_match(trim(pickup_latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pickup_latitude) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'dropoff_longitude' AS column_name, dropoff_longitude AS value FROM trips_tpep
  WHERE dropoff_longitude IS NOT NULL AND (CASE WHEN regexp_full_match(trim(dropoff_longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dropoff_longitude) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'dropoff_latitude' AS column_name, dropoff_latitude AS value FROM trips_tpep
  WHERE dropoff_latitude IS NOT NULL AND (CASE WHEN regexp_full_match(trim(dropoff_latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dropoff_latitude) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'fare_amount' AS column_name, fare_amount AS value FROM trips_tpep
  WHERE fare_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'extra' AS column_name, extra AS value FROM trips_tpep
  WHERE extra IS NOT NULL AND (CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'mta_tax' AS column_name, mta_tax AS value FROM trips_tpep
  WHERE mta_tax IS NOT NULL AND (CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'tip_amount' AS column_name, tip_amount AS value FROM trips_tpep
  WHERE tip_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'tolls_amount' AS column_name, tolls_amount AS value FROM trips_tpep
  WHERE tolls_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'improvement_surcharge' AS column_name, improvement_surcharge AS value FROM trips_tpep
  WHERE improvement_surcharge IS NOT NULL AND (CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'B' AS era, 'total_amount' AS column_name, total_amount AS value FROM trips_tpep
  WHERE total_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'tpep_pickup_datetime' AS column_name, tpep_pickup_datetime AS value FROM trips_zoned
  WHERE tpep_pickup_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'tpep_dropoff_datetime' AS column_name, tpep_dropoff_datetime AS value FROM trips_zoned
  WHERE tpep_dropoff_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'passenger_count' AS column_name, passenger_count AS value FROM trips_zoned
  WHERE passenger_count IS NOT NULL AND (CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'trip_distance' AS column_name, trip_distance AS value FROM trips_zoned
  WHERE trip_distance IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'fare_amount' AS column_name, fare_amount AS value FROM trips_zoned
  WHERE fare_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'extra' AS column_name, extra AS value FROM trips_zoned
  WHERE extra IS NOT NULL AND (CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'mta_tax' AS column_name, mta_tax AS value FROM trips_zoned
  WHERE mta_tax IS NOT NULL AND (CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'tip_amount' AS column_name, tip_amount AS value FROM trips_zoned
  WHERE tip_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'tolls_amount' AS column_name, tolls_amount AS value FROM trips_zoned
  WHERE tolls_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'improvement_surcharge' AS column_name, improvement_surcharge AS value FROM trips_zoned
  WHERE improvement_surcharge IS NOT NULL AND (CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'C' AS era, 'total_amount' AS column_name, total_amount AS value FROM trips_zoned
  WHERE total_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END) IS NULL
) GROUP BY era, column_name
