SELECT departure_airport, arrival_airport, fare_conditions, count(*) AS ticketed, count(*) FILTER (no_show) AS no_shows,
       avg(no_show::INTEGER) AS no_show_rate
FROM (SELECT DISTINCT s.ticket_no, s.flight_id, fare_conditions, p.ticket_no IS NULL AS no_show
      FROM ticket_flights s LEFT JOIN boarding_passes p USING (ticket_no, flight_id))
JOIN flights USING (flight_id)
WHERE actual_departure IS NOT NULL
GROUP BY ALL
