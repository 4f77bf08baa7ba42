WITH counted (table_name, column_name, source_rows, filled) AS (
    SELECT 'flights', 'flight_id', count(*), count(flight_id) FROM flights
    UNION ALL SELECT 'flights', 'scheduled_departure', count(*), count(scheduled_departure) FROM flights
    UNION ALL SELECT 'flights', 'scheduled_arrival', count(*), count(scheduled_arrival) FROM flights
    UNION ALL SELECT 'tickets', 'ticket_no', count(*), count(ticket_no) FROM tickets
    UNION ALL SELECT 'tickets', 'book_ref', count(*), count(book_ref) FROM tickets
    UNION ALL SELECT 'tickets', 'passenger_id', count(*), count(passenger_id) FROM tickets
    UNION ALL SELECT 'bookings', 'book_ref', count(*), count(book_ref) FROM bookings
    UNION ALL SELECT 'bookings', 'book_date', count(*), count(book_date) FROM bookings
    UNION ALL SELECT 'bookings', 'total_amount', count(*), count(total_amount) FROM bookings
    UNION ALL SELECT 'ticket_flights', 'ticket_no', count(*), count(ticket_no) FROM ticket_flights
    UNION ALL SELECT 'ticket_flights', 'flight_id', count(*), count(flight_id) FROM ticket_flights
    UNION ALL SELECT 'boarding_passes', 'ticket_no', count(*), count(ticket_no) FROM boarding_passes
    UNION ALL SELECT 'boarding_passes', 'flight_id', count(*), count(flight_id) FROM boarding_passes
)
SELECT table_name, column_name, source_rows - filled AS null_rows, loaded, if(loaded, source_rows, 0) AS stored_rows
FROM (SELECT *, bool_and(filled = source_rows) OVER (PARTITION BY table_name) AS loaded FROM counted)
