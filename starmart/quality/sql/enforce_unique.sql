WITH keyed (constraint_name, key_1, key_2, content) AS (
    SELECT 'flight', flight_id::VARCHAR, '', to_json(t)::VARCHAR FROM flights t
    UNION ALL SELECT 'passenger', passenger_id, '', to_json(t)::VARCHAR FROM tickets t
    UNION ALL SELECT 'segment', ticket_no, flight_id::VARCHAR, to_json(t)::VARCHAR FROM ticket_flights t
    UNION ALL SELECT 'pass', ticket_no, flight_id::VARCHAR, to_json(t)::VARCHAR FROM boarding_passes t
    UNION ALL SELECT 'seat_taken', flight_id::VARCHAR, seat_no, to_json(t)::VARCHAR FROM boarding_passes t
    UNION ALL SELECT 'seat_map', aircraft_code, seat_no, to_json(t)::VARCHAR FROM seats t
)
SELECT constraint_name, key_1, key_2, count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
