WITH fact AS (
    SELECT flight_id, round(amount, 2) AS amount, (scheduled_departure AT TIME ZONE 'UTC')::DATE AS full_date
    FROM ticket_flights
    JOIN flights f USING (flight_id)
    LEFT JOIN boarding_passes USING (ticket_no, flight_id)
    WHERE full_date BETWEEN '2016-01-01' AND '2020-12-30'
)
SELECT CASE WHEN d IS NOT NULL THEN 'day' WHEN m IS NOT NULL THEN 'month' WHEN y IS NOT NULL THEN 'year' ELSE 'total'
       END AS grain,
       coalesce(d, m, y, 'all') AS period, count(*) AS fact_rows, count(DISTINCT flight_id) AS flight_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(if(isodow(full_date) > 5, amount, 0)), 0)::DECIMAL(20, 2) AS weekend_revenue
FROM (SELECT *, full_date::VARCHAR AS d, strftime(full_date, '%Y-%m') AS m, strftime(full_date, '%Y') AS y FROM fact)
GROUP BY GROUPING SETS ((d), (m), (y), ())
