WITH times AS (
    SELECT ticket_no, book_date AS seen FROM tickets JOIN bookings USING (book_ref)
    UNION ALL
    SELECT ticket_no, scheduled_departure AT TIME ZONE 'UTC' FROM ticket_flights JOIN flights USING (flight_id)
), judged AS (
    SELECT *,
           ticket_no IN (SELECT ticket_no FROM times GROUP BY ALL HAVING max(seen) < TIMESTAMP '2020-06-15') AS is_old,
           CASE WHEN json_valid(contact_data) THEN contact_data END AS doc
    FROM tickets
), marked AS (
    -- The lists are reversed so that the last of repeated keys is found.
    SELECT *,
           list_reverse(json_extract_string(doc, '$.*'))[list_position(list_reverse(json_keys(doc)), 'email')] AS email,
           if(passenger_id <> '0000 000000', bool_and(is_old) OVER person, is_old) AS erased,
           passenger_id IS NULL OR ticket_no = max(ticket_no) OVER person AS in_dimension
    FROM judged WINDOW person AS (PARTITION BY passenger_id)
)
SELECT layer, if(layer = 'mart', NULL, ticket_no) AS ticket_no, if(erased, NULL, passenger_id) AS passenger_id,
       if(erased, NULL, if(layer = 'raw', passenger_name, upper(trim(passenger_name, ' ')))) AS passenger_name,
       if(erased, NULL, email) AS email
FROM marked, (VALUES ('raw'), ('staging'), ('mart')) layers (layer)
WHERE layer <> 'mart' OR in_dimension
