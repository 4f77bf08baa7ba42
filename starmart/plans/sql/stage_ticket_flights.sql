SELECT ticket_no, flight_id, fare_conditions, round(amount, 2)::DECIMAL(10, 2) AS amount,
       TIMESTAMP '2020-12-15' AS load_timestamp
FROM ticket_flights
