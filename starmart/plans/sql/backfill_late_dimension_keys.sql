WITH fact AS (
    SELECT *
    FROM ticket_flights
    JOIN flights f USING (flight_id)
    LEFT JOIN boarding_passes USING (ticket_no, flight_id)
), late_airports AS (
    SELECT airport_code FROM airports_next EXCEPT SELECT airport_code FROM airports
), repaired AS (
    SELECT ticket_no, flight_id, 'passenger' AS key_role, late.passenger_id AS natural_key
    FROM fact LEFT JOIN tickets early USING (ticket_no) JOIN tickets_next late USING (ticket_no)
    WHERE early.passenger_id IS NULL AND late.passenger_id IS NOT NULL
    UNION ALL
    SELECT ticket_no, flight_id, 'aircraft', aircraft_code FROM fact
    WHERE aircraft_code IN (SELECT aircraft_code FROM aircrafts_next EXCEPT SELECT aircraft_code FROM aircrafts)
    UNION ALL
    SELECT ticket_no, flight_id, 'departure_airport', departure_airport FROM fact
    WHERE departure_airport IN (SELECT * FROM late_airports)
    UNION ALL
    SELECT ticket_no, flight_id, 'arrival_airport', arrival_airport FROM fact
    WHERE arrival_airport IN (SELECT * FROM late_airports)
)
SELECT *, count(*) AS fact_rows FROM repaired GROUP BY ALL
