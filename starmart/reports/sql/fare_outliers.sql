WITH fares AS (
    SELECT ticket_no, flight_id, fare_conditions, departure_airport, arrival_airport,
           round(amount, 2)::DECIMAL(10, 2) AS amount
    FROM ticket_flights JOIN flights USING (flight_id)
    WHERE amount IS NOT NULL
), quartiles AS (
    SELECT departure_airport, arrival_airport, fare_conditions,
           list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM fares GROUP BY departure_airport, arrival_airport, fare_conditions
)
SELECT ticket_no, flight_id, fare_conditions, amount, q1, q3
FROM fares JOIN quartiles USING (departure_airport, arrival_airport, fare_conditions)
WHERE q1 - amount > 3 * (q3 - q1) OR amount - q3 > 3 * (q3 - q1)
