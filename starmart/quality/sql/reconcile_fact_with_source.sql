WITH segments AS (
    SELECT fare_conditions, round(amount, 2) AS amount,
           CASE WHEN flight_id IN (SELECT flight_id FROM flights) THEN coalesce(passes, 1) ELSE 0 END AS copies
    FROM ticket_flights
    LEFT JOIN (SELECT ticket_no, flight_id, count(*) AS passes FROM boarding_passes GROUP BY ALL)
        USING (ticket_no, flight_id)
)
SELECT fare_conditions, count(*) AS source_rows, count(*) FILTER (copies = 0) AS dropped_rows,
       sum(greatest(copies - 1, 0))::BIGINT AS surplus_rows, sum(copies)::BIGINT AS fact_rows,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS source_amount,
       coalesce(sum(if(copies = 0, amount, 0)), 0)::DECIMAL(20, 2) AS dropped_amount,
       coalesce(sum(greatest(copies - 1, 0) * amount), 0)::DECIMAL(20, 2) AS surplus_amount,
       coalesce(sum(copies * amount), 0)::DECIMAL(20, 2) AS fact_amount
FROM segments
GROUP BY fare_conditions
