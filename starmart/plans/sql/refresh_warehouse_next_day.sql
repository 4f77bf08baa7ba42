-- All columns but fact_id, whose values are free.
WITH named AS (
    SELECT ticket_no, passenger_id,
           first(upper(trim(passenger_name, ' '))) OVER (PARTITION BY passenger_id ORDER BY ticket_no DESC)
               AS passenger_name
    FROM tickets_next WHERE passenger_id IS NOT NULL
), cities AS (
    SELECT airport_code, trim(city, ' ') AS city, TIMESTAMP '2020-12-16' AS loaded FROM airports_next
    UNION ALL
    SELECT airport_code, trim(city, ' '), TIMESTAMP '2020-12-15'
    FROM airports ANTI JOIN airports_next USING (airport_code)
), ranges AS (
    SELECT aircraft_code, range_km FROM aircrafts_next
    UNION ALL
    SELECT aircraft_code, range_km FROM aircrafts ANTI JOIN aircrafts_next USING (aircraft_code)
)
SELECT ticket_no, flight_id, passenger_id, passenger_name, origin.city AS departure_city,
       destination.city AS arrival_city, range_km, origin.loaded AS departure_airport_loaded
FROM ticket_flights
JOIN flights f USING (flight_id)
LEFT JOIN boarding_passes USING (ticket_no, flight_id)
LEFT JOIN named USING (ticket_no)
LEFT JOIN ranges USING (aircraft_code)
LEFT JOIN cities origin ON origin.airport_code = departure_airport
LEFT JOIN cities destination ON destination.airport_code = arrival_airport
