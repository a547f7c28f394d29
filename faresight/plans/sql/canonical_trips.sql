-- Canonical trips of every era, stated in DuckDB SQL over the raw tables
-- trips_legacy, trips_tpep, trips_zoned and taxi_zones. Used by the tests as
-- an independent statement of what the Spark harmonisation computes.
SELECT
  vendor_name AS Vendor,
  CASE WHEN regexp_full_match(trim(Trip_Pickup_DateTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(trim(Trip_Pickup_DateTime), '%Y-%m-%d %H:%M:%S') END AS PickupDateTime,
  CASE WHEN regexp_full_match(trim(Trip_Dropoff_DateTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(trim(Trip_Dropoff_DateTime), '%Y-%m-%d %H:%M:%S') END AS DropOffDateTime,
  CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END AS PassengerCount,
  CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS TripDistance,
  CASE CASE WHEN regexp_full_match(trim(rate_code), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(TRY_CAST(trim(rate_code) AS DOUBLE)) AS INTEGER) END
    WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
    WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Unknown' ELSE 'Unknown' END AS RateCode,
  store_and_forward AS StoreAndFwdFlag,
  CAST(NULL AS VARCHAR) AS PickupBorough, CAST(NULL AS VARCHAR) AS PickupZone,
  CAST(NULL AS VARCHAR) AS DropOffBorough, CAST(NULL AS VARCHAR) AS DropOffZone,
  CASE WHEN regexp_full_match(trim(Start_Lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Start_Lon) AS DOUBLE) END AS PickupLongitude,
  CASE WHEN regexp_full_match(trim(Start_Lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Start_Lat) AS DOUBLE) END AS PickupLatitude,
  CASE WHEN regexp_full_match(trim(End_Lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(End_Lon) AS DOUBLE) END AS DropOffLongitude,
  CASE WHEN regexp_full_match(trim(End_Lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(End_Lat) AS DOUBLE) END AS DropOffLatitude,
  CASE upper(payment_type)
    WHEN '1' THEN 'Credit card' WHEN 'CRE' THEN 'Credit card' WHEN 'CREDIT' THEN 'Credit card'
    WHEN '2' THEN 'Cash' WHEN 'CSH' THEN 'Cash' WHEN 'CASH' THEN 'Cash' WHEN 'CAS' THEN 'Cash'
    WHEN '3' THEN 'No charge' WHEN 'NOC' THEN 'No charge' WHEN 'NO' THEN 'No charge'
    WHEN '4' THEN 'Dispute' WHEN 'DIS' THEN 'Dispute' WHEN 'DISPUTE' THEN 'Dispute'
    WHEN '5' THEN 'Unknown' WHEN 'UNK' THEN 'Unknown' WHEN '6' THEN 'Voided trip' ELSE 'Unknown' END AS PaymentType,
  CASE WHEN regexp_full_match(trim(fare_amt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amt) AS DOUBLE) END AS FareAmount,
  CASE WHEN regexp_full_match(trim(surcharge), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(surcharge) AS DOUBLE) END AS ExtraAmount,
  CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END AS MTATax,
  CASE WHEN regexp_full_match(trim(tip_amt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amt) AS DOUBLE) END AS TipAmount,
  CASE WHEN regexp_full_match(trim(tolls_amt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amt) AS DOUBLE) END AS TollAmount,
  CAST(NULL AS DOUBLE) AS ImprovementSurcharge,
  CASE WHEN regexp_full_match(trim(total_amt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amt) AS DOUBLE) END AS TotalAmount,
  year, month
FROM trips_legacy
UNION ALL
SELECT
  VendorID AS Vendor,
  CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(trim(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(trim(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END,
  CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END,
  CASE CASE WHEN regexp_full_match(trim(RateCodeID), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(TRY_CAST(trim(RateCodeID) AS DOUBLE)) AS INTEGER) END
    WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
    WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Unknown' ELSE 'Unknown' END,
  store_and_fwd_flag,
  NULL, NULL, NULL, NULL,
  CASE WHEN regexp_full_match(trim(pickup_longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pickup_longitude) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(pickup_latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pickup_latitude) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(dropoff_longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dropoff_longitude) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(dropoff_latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dropoff_latitude) AS DOUBLE) END,
  CASE payment_type
    WHEN '1' THEN 'Credit card' WHEN 'CRE' THEN 'Credit card' WHEN 'CREDIT' THEN 'Credit card'
    WHEN '2' THEN 'Cash' WHEN 'CSH' THEN 'Cash' WHEN 'CASH' THEN 'Cash' WHEN 'CAS' THEN 'Cash'
    WHEN '3' THEN 'No charge' WHEN 'NOC' THEN 'No charge' WHEN 'NO' THEN 'No charge'
    WHEN '4' THEN 'Dispute' WHEN 'DIS' THEN 'Dispute' WHEN 'DISPUTE' THEN 'Dispute'
    WHEN '5' THEN 'Unknown' WHEN 'UNK' THEN 'Unknown' WHEN '6' THEN 'Voided trip' ELSE 'Unknown' END,
  CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END,
  year, month
FROM trips_tpep
UNION ALL
SELECT
  CASE CASE WHEN regexp_full_match(trim(z.VendorID), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(TRY_CAST(trim(z.VendorID) AS DOUBLE)) AS INTEGER) END
    WHEN 1 THEN 'CMT' WHEN 2 THEN 'Verifone' END,
  CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(trim(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(trim(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END,
  CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END,
  CASE CASE WHEN regexp_full_match(trim(RateCodeID), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(TRY_CAST(trim(RateCodeID) AS DOUBLE)) AS INTEGER) END
    WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
    WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Unknown' ELSE 'Unknown' END,
  store_and_fwd_flag,
  pz.Borough, pz.Zone, dz.Borough, dz.Zone,
  NULL, NULL, NULL, NULL,
  CASE payment_type
    WHEN '1' THEN 'Credit card' WHEN 'CRE' THEN 'Credit card' WHEN 'CREDIT' THEN 'Credit card'
    WHEN '2' THEN 'Cash' WHEN 'CSH' THEN 'Cash' WHEN 'CASH' THEN 'Cash' WHEN 'CAS' THEN 'Cash'
    WHEN '3' THEN 'No charge' WHEN 'NOC' THEN 'No charge' WHEN 'NO' THEN 'No charge'
    WHEN '4' THEN 'Dispute' WHEN 'DIS' THEN 'Dispute' WHEN 'DISPUTE' THEN 'Dispute'
    WHEN '5' THEN 'Unknown' WHEN 'UNK' THEN 'Unknown' WHEN '6' THEN 'Voided trip' ELSE 'Unknown' END,
  CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END,
  CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END,
  z.year, z.month
FROM trips_zoned z
LEFT JOIN taxi_zones pz ON pz.LocationID = CASE WHEN regexp_full_match(trim(z.PULocationID), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                              THEN TRY_CAST(trunc(TRY_CAST(trim(z.PULocationID) AS DOUBLE)) AS INTEGER) END
LEFT JOIN taxi_zones dz ON dz.LocationID = CASE WHEN regexp_full_match(trim(z.DOLocationID), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                              THEN TRY_CAST(trunc(TRY_CAST(trim(z.DOLocationID) AS DOUBLE)) AS INTEGER) END
