WITH named AS (
    SELECT ticket_no, passenger_id,
           first(upper(trim(passenger_name, ' '))) OVER (PARTITION BY passenger_id ORDER BY ticket_no DESC)
               AS passenger_name
    FROM tickets WHERE passenger_id IS NOT NULL
)
SELECT ticket_no, flight_id,
       CASE WHEN (scheduled_departure AT TIME ZONE 'UTC')::DATE BETWEEN '2016-01-01' AND '2020-12-30'
            THEN (scheduled_departure AT TIME ZONE 'UTC')::DATE
       END AS full_date,
       passenger_id, passenger_name,
       (SELECT trim(city, ' ') FROM airports WHERE airport_code = f.departure_airport) AS departure_city,
       (SELECT trim(city, ' ') FROM airports WHERE airport_code = f.arrival_airport) AS arrival_city,
       (SELECT range_km FROM aircrafts a WHERE a.aircraft_code = f.aircraft_code) AS range_km,
       seat_no, upper(trim(status, ' ')) AS status, round(amount, 2)::DECIMAL(10, 2) AS amount,
       (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 6e7 AS departure_delay_minutes
FROM ticket_flights
JOIN flights f USING (flight_id)
LEFT JOIN boarding_passes USING (ticket_no, flight_id)
LEFT JOIN named USING (ticket_no)
