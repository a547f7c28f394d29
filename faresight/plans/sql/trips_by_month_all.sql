SELECT CASE WHEN year * 100 + month <= 201412 THEN 'A' WHEN year * 100 + month <= 201606 THEN 'B'
            WHEN year * 100 + month <= 201612 THEN 'C' ELSE 'D' END AS era,
       year, month, count(*) AS trips
FROM canonical_trips GROUP BY year, month ORDER BY year, month
