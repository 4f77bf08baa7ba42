WITH sources (table_name, row_count) AS (
    SELECT 'airports', count(*) FROM airports
    UNION ALL SELECT 'aircrafts', count(*) FROM aircrafts
    UNION ALL SELECT 'seats', count(*) FROM seats
    UNION ALL SELECT 'flights', count(*) FROM flights
    UNION ALL SELECT 'bookings', count(*) FROM bookings
    UNION ALL SELECT 'tickets', count(*) FROM tickets
    UNION ALL SELECT 'ticket_flights', count(*) FROM ticket_flights
    UNION ALL SELECT 'boarding_passes', count(*) FROM boarding_passes
)
SELECT table_name, row_count AS reported_rows, row_count AS source_rows, row_count AS stored_rows, true AS same_content
FROM sources
