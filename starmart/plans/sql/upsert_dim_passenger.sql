-- All columns but the surrogate keys, whose values are free.
WITH delivered AS (
    SELECT *, TIMESTAMP '2020-12-15' AS load_timestamp FROM tickets
    UNION ALL SELECT *, TIMESTAMP '2020-12-16' FROM tickets_next
), contacts AS (
    -- The lists are reversed so that the last of repeated keys is found.
    SELECT load_timestamp, ticket_no, book_ref, passenger_id, upper(trim(passenger_name, ' ')) AS passenger_name,
           texts[list_position(names, 'email')] AS email, texts[list_position(names, 'phone')] AS phone
    FROM (SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract_string(doc, '$.*')) AS texts
          FROM (SELECT *, CASE WHEN json_valid(contact_data) THEN contact_data END AS doc FROM delivered))
)
SELECT passenger_id, passenger_name, email, phone, load_timestamp
FROM contacts
QUALIFY passenger_id IS NULL
     OR row_number() OVER (PARTITION BY passenger_id ORDER BY load_timestamp DESC, ticket_no DESC) = 1
