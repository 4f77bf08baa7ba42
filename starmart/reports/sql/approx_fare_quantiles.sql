-- Each group's fares in ascending order, against which the estimates' ranks are checked.
SELECT departure_airport, arrival_airport, fare_conditions, list(round(amount, 2) ORDER BY amount) AS fares
FROM ticket_flights JOIN flights USING (flight_id)
WHERE amount IS NOT NULL
GROUP BY ALL
