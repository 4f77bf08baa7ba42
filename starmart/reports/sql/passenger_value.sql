SELECT *, rank() OVER (ORDER BY spend DESC) AS spend_rank
FROM (SELECT passenger_id, count(DISTINCT ticket_no) AS ticket_count, count(flight_id) AS segments,
             coalesce(sum(round(amount, 2)), 0)::DECIMAL(20, 2) AS spend, max(book_date) AS last_booked
      FROM tickets LEFT JOIN bookings USING (book_ref) LEFT JOIN ticket_flights USING (ticket_no)
      WHERE passenger_id IS NOT NULL
      GROUP BY passenger_id)
