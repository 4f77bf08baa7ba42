SELECT 'tickets' AS table_name, 'contact_data' AS column_name, ticket_no AS row_key, 'invalid_json' AS reason,
       contact_data AS raw_value
FROM tickets WHERE NOT json_valid(contact_data)
UNION ALL
SELECT 'aircrafts', 'model', aircraft_code, 'invalid_json', model
FROM aircrafts WHERE starts_with(model, '{') AND NOT json_valid(model)
UNION ALL
SELECT 'bookings', 'total_amount', book_ref, 'overflow', total_amount::VARCHAR
FROM bookings WHERE abs(total_amount) >= 99999999.995
