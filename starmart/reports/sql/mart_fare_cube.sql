WITH fact AS (
    SELECT (SELECT trim(city, ' ') FROM airports WHERE airport_code = f.departure_airport) AS departure_city,
           (SELECT aircraft_code FROM aircrafts a WHERE a.aircraft_code = f.aircraft_code) AS aircraft_code,
           fare_conditions, passenger_id, amount
    FROM ticket_flights
    JOIN flights f USING (flight_id)
    LEFT JOIN boarding_passes USING (ticket_no, flight_id)
    LEFT JOIN tickets USING (ticket_no)
)
SELECT grouping(departure_city, aircraft_code, fare_conditions)::INTEGER AS rolled_up,
       departure_city, aircraft_code, fare_conditions, count(*) AS fact_rows,
       count(DISTINCT passenger_id) AS passengers, coalesce(sum(round(amount, 2)), 0)::DECIMAL(20, 2) AS revenue
FROM fact
GROUP BY CUBE (departure_city, aircraft_code, fare_conditions)
HAVING count(*) > 0
