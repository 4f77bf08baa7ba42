SELECT DISTINCT ticket_no, flight_id, seat_no, concat_ws(',',
           CASE WHEN EXISTS (SELECT 1 FROM boarding_passes o
                             WHERE o.flight_id = p.flight_id AND o.seat_no = p.seat_no AND o.ticket_no <> p.ticket_no)
                THEN 'given_twice' END,
           CASE WHEN (SELECT bool_and(s.seat_no <> p.seat_no) FROM seats s WHERE s.aircraft_code = f.aircraft_code)
                THEN 'not_on_seat_map' END) AS problems
FROM boarding_passes p LEFT JOIN flights f USING (flight_id)
WHERE problems <> ''
