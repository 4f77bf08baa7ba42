SELECT ticket_no, flight_id, boarding_no, seat_no, TIMESTAMP '2020-12-15' AS load_timestamp
FROM boarding_passes
