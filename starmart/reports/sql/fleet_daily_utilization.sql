WITH flown AS (
    SELECT *, epoch_us(actual_departure) AS up, epoch_us(actual_arrival) AS down
    FROM flights WHERE actual_arrival > actual_departure
), midnights AS (
    SELECT epoch_us(unnest(generate_series(make_timestamp(min(up))::DATE, make_timestamp(max(down)), INTERVAL 1 DAY)))
        AS midnight
    FROM flown
)
SELECT aircraft_code, make_timestamp(midnight)::DATE AS full_date, count(*) AS flight_count,
       sum(least(down, midnight + 86400000000) - greatest(up, midnight)) / 6e7 AS airborne_minutes
FROM flown JOIN midnights ON up < midnight + 86400000000 AND down > midnight
WHERE aircraft_code IS NOT NULL
GROUP BY aircraft_code, full_date
