WITH counted (table_name, row_count, column_count, rejected_values) AS (
    SELECT 'flights', count(*), 13, 0 FROM flights
    UNION ALL SELECT 'airports', count(*), 6, 0 FROM airports
    UNION ALL SELECT 'aircrafts', count(*), 4, count(*) FILTER (model LIKE '{%' AND NOT json_valid(model))
    FROM aircrafts
    UNION ALL SELECT 'tickets', count(*), 6, count(*) FILTER (NOT json_valid(contact_data)) FROM tickets
    UNION ALL SELECT 'bookings', count(*), 4, count(*) FILTER (abs(total_amount) >= 99999999.995) FROM bookings
    UNION ALL SELECT 'ticket_flights', count(*), 5, 0 FROM ticket_flights
    UNION ALL SELECT 'boarding_passes', count(*), 5, 0 FROM boarding_passes
)
SELECT *, CASE WHEN row_count > 0 THEN TIMESTAMP '2020-12-16' END AS load_timestamp
FROM counted
