WITH cells (table_name, column_name, key_value) AS (
    SELECT 'ticket_flights', 'flight_id', flight_id::VARCHAR FROM ticket_flights
    UNION ALL SELECT 'ticket_flights', 'ticket_no', ticket_no::VARCHAR FROM ticket_flights
    UNION ALL SELECT 'tickets', 'passenger_id', passenger_id::VARCHAR FROM tickets
    UNION ALL SELECT 'flights', 'departure_airport', departure_airport::VARCHAR FROM flights
    UNION ALL SELECT 'flights', 'aircraft_code', aircraft_code::VARCHAR FROM flights
)
SELECT table_name, column_name, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS non_null_rows
FROM cells
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY 100 * estimated_rows >= non_null_rows
