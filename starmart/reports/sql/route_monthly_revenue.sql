WITH monthly AS (
    SELECT departure_airport, arrival_airport,
           date_trunc('month', scheduled_departure AT TIME ZONE 'UTC')::DATE AS month_start,
           count(*) AS segments, coalesce(sum(round(amount, 2)), 0)::DECIMAL(20, 2) AS revenue
    FROM ticket_flights JOIN flights USING (flight_id)
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND scheduled_departure IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue,
       (SELECT 1 + count(*) FROM monthly o WHERE o.month_start = m.month_start AND o.revenue > m.revenue)::INTEGER
           AS revenue_rank
FROM monthly m
LEFT JOIN monthly p ON p.departure_airport = m.departure_airport AND p.arrival_airport = m.arrival_airport
                   AND p.month_start + INTERVAL 1 MONTH = m.month_start
