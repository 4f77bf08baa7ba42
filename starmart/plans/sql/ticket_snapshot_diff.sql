SELECT ticket_no, 'update' AS change_type, concat_ws(',',
           CASE WHEN a.book_ref IS DISTINCT FROM b.book_ref THEN 'book_ref' END,
           CASE WHEN a.passenger_id IS DISTINCT FROM b.passenger_id THEN 'passenger_id' END,
           CASE WHEN upper(trim(a.passenger_name, ' ')) IS DISTINCT FROM upper(trim(b.passenger_name, ' '))
                THEN 'passenger_name' END,
           CASE WHEN a.contact_data IS DISTINCT FROM b.contact_data THEN 'contact_data' END) AS changed_columns
FROM tickets a JOIN tickets_next b USING (ticket_no)
WHERE changed_columns <> ''
UNION ALL SELECT ticket_no, 'insert', NULL FROM tickets_next ANTI JOIN tickets USING (ticket_no)
UNION ALL SELECT ticket_no, 'delete', NULL FROM tickets ANTI JOIN tickets_next USING (ticket_no)
