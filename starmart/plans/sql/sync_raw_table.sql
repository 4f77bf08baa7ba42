SELECT ticket_no, book_ref, passenger_id, passenger_name,
       CASE WHEN trim(contact_data, e' \t\n\r') <> 'null' THEN contact_data END AS contact_data
FROM tickets_next
