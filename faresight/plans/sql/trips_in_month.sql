SELECT * FROM canonical_trips WHERE year = 2009 AND month = 7
