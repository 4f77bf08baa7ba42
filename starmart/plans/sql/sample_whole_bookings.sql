-- The counts of all bookings. The sample's rows are a subset of these.
SELECT book_ref,
       (SELECT count(*) FROM tickets t WHERE t.book_ref = b.book_ref) AS ticket_count,
       (SELECT count(*) FROM tickets t JOIN ticket_flights USING (ticket_no) WHERE t.book_ref = b.book_ref)
           AS segment_count,
       (SELECT count(*) FROM tickets t JOIN boarding_passes USING (ticket_no) WHERE t.book_ref = b.book_ref)
           AS pass_count
FROM bookings b
