SELECT PassengerCount, count(*) AS trips FROM canonical_trips GROUP BY PassengerCount ORDER BY PassengerCount DESC NULLS LAST
