WITH daily AS (
    SELECT departure_airport, (scheduled_departure AT TIME ZONE 'UTC')::DATE AS sold_for,
           sum(round(amount, 2)) AS amount
    FROM ticket_flights JOIN flights USING (flight_id)
    WHERE departure_airport IS NOT NULL AND scheduled_departure IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT departure_airport, unnest(generate_series(min(sold_for), max(sold_for), INTERVAL 1 DAY))::DATE AS full_date
    FROM daily GROUP BY departure_airport
)
SELECT departure_airport, full_date,
       coalesce(sum(if(sold_for = full_date, amount, 0)), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(if(sold_for > full_date - 7, amount, 0)), 0)::DECIMAL(20, 2) AS revenue_7_days,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue_to_date
FROM days JOIN daily USING (departure_airport)
WHERE sold_for <= full_date
GROUP BY departure_airport, full_date
