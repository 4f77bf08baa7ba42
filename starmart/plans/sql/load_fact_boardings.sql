-- The fact without its id, and with natural keys in place of the surrogate keys, whose values are free.
SELECT strftime(f.scheduled_departure AT TIME ZONE 'UTC', '%Y%m%d')::INTEGER AS date_sk, passenger_id,
       (SELECT aircraft_code FROM aircrafts a WHERE a.aircraft_code = f.aircraft_code) AS aircraft_code,
       (SELECT airport_code FROM airports WHERE airport_code = f.departure_airport) AS departure_airport,
       (SELECT airport_code FROM airports WHERE airport_code = f.arrival_airport) AS arrival_airport,
       ticket_no, flight_id, flight_no, fare_conditions, boarding_no::VARCHAR AS boarding_no, seat_no,
       upper(trim(status, ' ')) AS status, round(amount, 2)::DECIMAL(10, 2) AS amount,
       f.scheduled_departure AT TIME ZONE 'UTC' AS scheduled_departure,
       f.actual_departure AT TIME ZONE 'UTC' AS actual_departure,
       (epoch_us(f.actual_departure) - epoch_us(f.scheduled_departure)) / 6e7 AS departure_delay_minutes,
       (epoch_us(f.actual_arrival) - epoch_us(f.scheduled_arrival)) / 6e7 AS arrival_delay_minutes,
       (epoch_us(f.actual_arrival) - epoch_us(f.actual_departure)) / 6e7 AS flight_duration_minutes,
       TIMESTAMP '2020-12-15' AS load_timestamp
FROM ticket_flights
JOIN flights f USING (flight_id)
LEFT JOIN boarding_passes USING (ticket_no, flight_id)
LEFT JOIN tickets USING (ticket_no)
