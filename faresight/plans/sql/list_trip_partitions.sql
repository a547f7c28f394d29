SELECT year, month, count(*) AS trips FROM canonical_trips GROUP BY year, month
