SELECT * FROM canonical_trips
