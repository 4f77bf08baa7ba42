-- The exact counts that the sketches estimate.
SELECT ['airport_month', 'airport', 'month', 'total'][grouping(departure_airport, month_start) + 1] AS grain,
       departure_airport, month_start, count(*) AS segments, count(DISTINCT passenger_id) AS passengers
FROM (SELECT *, date_trunc('month', scheduled_departure AT TIME ZONE 'UTC')::DATE AS month_start
      FROM ticket_flights JOIN flights USING (flight_id) JOIN tickets USING (ticket_no))
WHERE passenger_id IS NOT NULL AND departure_airport IS NOT NULL AND month_start IS NOT NULL
GROUP BY CUBE (departure_airport, month_start)
HAVING count(*) > 0
