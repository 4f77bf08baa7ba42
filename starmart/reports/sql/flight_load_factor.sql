SELECT *, boarded / capacity AS load_factor, if(sold < capacity, 0, sold - capacity) AS oversold
FROM (SELECT flight_id,
             (SELECT nullif(count(DISTINCT seat_no), 0) FROM seats s WHERE s.aircraft_code = f.aircraft_code)
                 AS capacity,
             (SELECT count(DISTINCT ticket_no) FROM ticket_flights s WHERE s.flight_id = f.flight_id) AS sold,
             (SELECT count(DISTINCT ticket_no) FROM ticket_flights s JOIN boarding_passes USING (ticket_no, flight_id)
              WHERE s.flight_id = f.flight_id) AS boarded
      FROM flights f)
