WITH curve AS (
    SELECT fare_conditions, ((scheduled_departure AT TIME ZONE 'UTC')::DATE - book_date::DATE)::INTEGER AS days_ahead,
           count(*) AS segments, coalesce(sum(round(amount, 2)), 0)::DECIMAL(20, 2) AS revenue
    FROM ticket_flights JOIN flights USING (flight_id) JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)
    WHERE scheduled_departure IS NOT NULL AND book_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT sum(o.segments) FILTER (o.days_ahead >= c.days_ahead) / sum(o.segments)
           FROM curve o WHERE o.fare_conditions IS NOT DISTINCT FROM c.fare_conditions) AS share_sold
FROM curve c
