WITH totals AS (
    SELECT book_ref, count(DISTINCT t.ticket_no) AS ticket_count, count(flight_id) AS segment_count,
           round(any_value(total_amount), 2)::DECIMAL(12, 2) AS total_amount,
           coalesce(sum(round(amount, 2)), 0)::DECIMAL(20, 2) AS fare_total
    FROM bookings LEFT JOIN tickets t USING (book_ref) LEFT JOIN ticket_flights USING (ticket_no)
    GROUP BY book_ref
)
SELECT *, (total_amount - fare_total)::DECIMAL(21, 2) AS difference
FROM totals
WHERE total_amount IS DISTINCT FROM fare_total
