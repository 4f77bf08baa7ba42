WITH sales AS (
    SELECT round(amount, 2) AS amount, book_date::DATE AS sold_on,
           (actual_departure AT TIME ZONE 'UTC')::DATE AS flown_on
    FROM ticket_flights JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)
    LEFT JOIN flights USING (flight_id)
    WHERE amount IS NOT NULL AND book_date IS NOT NULL
), movements (full_date, received, flown) AS (
    SELECT sold_on, amount, 0 FROM sales
    UNION ALL SELECT greatest(sold_on, flown_on), 0, amount FROM sales WHERE flown_on IS NOT NULL
)
SELECT full_date, sum(received)::DECIMAL(20, 2) AS sold, sum(flown)::DECIMAL(20, 2) AS earned,
       (sum(sum(received - flown)) OVER (ORDER BY full_date))::DECIMAL(20, 2) AS unearned
FROM movements
GROUP BY full_date
