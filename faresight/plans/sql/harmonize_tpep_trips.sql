-- Canonical trips of the 2015 to mid-2016 layout (trips_tpep).
SELECT * FROM (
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
) AS t(Vendor, PickupDateTime, DropOffDateTime, PassengerCount, TripDistance, RateCode, StoreAndFwdFlag, PickupBorough, PickupZone, DropOffBorough, DropOffZone, PickupLongitude, PickupLatitude, DropOffLongitude, DropOffLatitude, PaymentType, FareAmount, ExtraAmount, MTATax, TipAmount, TollAmount, ImprovementSurcharge, TotalAmount, year, month)
