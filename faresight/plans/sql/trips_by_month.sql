SELECT year, month, count(*) AS trips FROM canonical_trips WHERE year < 2016 GROUP BY year, month ORDER BY year, month
