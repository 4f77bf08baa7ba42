WITH booked AS (
    SELECT DISTINCT passenger_id, flight_id, scheduled_departure, scheduled_arrival
    FROM ticket_flights JOIN flights USING (flight_id) JOIN tickets USING (ticket_no)
    WHERE scheduled_arrival > scheduled_departure
)
SELECT passenger_id, a.flight_id, count(*) AS overlapping_flights
FROM booked a JOIN booked b USING (passenger_id)
WHERE a.flight_id <> b.flight_id
  AND a.scheduled_departure < b.scheduled_arrival AND b.scheduled_departure < a.scheduled_arrival
GROUP BY ALL
