SELECT ticket_no, book_ref, passenger_id, upper(trim(passenger_name, ' ')) AS passenger_name,
       CASE WHEN json_valid(contact_data) AND trim(contact_data, e' \t\n\r') <> 'null' THEN contact_data END
           AS contact_data,
       TIMESTAMP '2020-12-15' AS load_timestamp
FROM tickets
