WITH contacts AS (
    -- The lists are reversed so that the last of repeated keys is found.
    SELECT ticket_no, book_ref, passenger_id, upper(trim(passenger_name, ' ')) AS passenger_name,
           texts[list_position(names, 'email')] AS email, texts[list_position(names, 'phone')] AS phone
    FROM (SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract_string(doc, '$.*')) AS texts
          FROM (SELECT *, CASE WHEN json_valid(contact_data) THEN contact_data END AS doc FROM tickets))
), sightings AS (
    SELECT * FROM contacts JOIN bookings USING (book_ref)
    WHERE passenger_id IS NOT NULL AND book_date IS NOT NULL
    QUALIFY ticket_no = max(ticket_no) OVER (PARTITION BY passenger_id, book_date)
), starts AS (
    SELECT * FROM sightings
    QUALIFY [passenger_name, email, phone]
        IS DISTINCT FROM lag([passenger_name, email, phone]) OVER (PARTITION BY passenger_id ORDER BY book_date)
)
SELECT passenger_id, (row_number() OVER versions)::INTEGER AS version_no, passenger_name, email, phone,
       book_date AS valid_from, lead(book_date) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY passenger_id ORDER BY book_date)
