-- Position, name and Spark type name of each canonical trip column.
SELECT * FROM (VALUES
  (1, 'Vendor', 'string'), (2, 'PickupDateTime', 'timestamp_ntz'), (3, 'DropOffDateTime', 'timestamp_ntz'),
  (4, 'PassengerCount', 'int'), (5, 'TripDistance', 'double'), (6, 'RateCode', 'string'),
  (7, 'StoreAndFwdFlag', 'string'), (8, 'PickupBorough', 'string'), (9, 'PickupZone', 'string'),
  (10, 'DropOffBorough', 'string'), (11, 'DropOffZone', 'string'), (12, 'PickupLongitude', 'double'),
  (13, 'PickupLatitude', 'double'), (14, 'DropOffLongitude', 'double'), (15, 'DropOffLatitude', 'double'),
  (16, 'PaymentType', 'string'), (17, 'FareAmount', 'double'), (18, 'ExtraAmount', 'double'),
  (19, 'MTATax', 'double'), (20, 'TipAmount', 'double'), (21, 'TollAmount', 'double'),
  (22, 'ImprovementSurcharge', 'double'), (23, 'TotalAmount', 'double'), (24, 'year', 'int'), (25, 'month', 'int')
) AS t(position, column_name, data_type)
