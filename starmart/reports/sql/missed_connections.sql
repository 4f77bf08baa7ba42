WITH legs AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id) AS leg_no
    FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) JOIN flights USING (flight_id)
    WHERE scheduled_departure IS NOT NULL
)
SELECT i.ticket_no, i.flight_id AS inbound_flight_id, o.flight_id AS outbound_flight_id,
       i.arrival_airport AS airport_code,
       (epoch_us(o.scheduled_departure) - epoch_us(i.scheduled_arrival)) / 6e7 AS planned_minutes,
       (epoch_us(o.actual_departure) - epoch_us(i.actual_arrival)) / 6e7 AS actual_minutes
FROM legs i
JOIN legs o ON o.ticket_no = i.ticket_no AND o.leg_no = i.leg_no + 1 AND o.departure_airport = i.arrival_airport
WHERE planned_minutes BETWEEN 0 AND 1440 AND actual_minutes < 30
