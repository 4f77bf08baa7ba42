WITH flown AS (
    SELECT *, epoch_us(actual_departure) AS up, epoch_us(actual_arrival) AS down
    FROM flights WHERE actual_arrival > actual_departure
), midnights AS (
    SELECT epoch_us(unnest(generate_series(make_timestamp(min(up))::DATE, make_timestamp(max(down)), INTERVAL 1 DAY)))
        AS midnight
    FROM flown
), loads AS (
    -- The load can reach a day's peak only at a take-off or at midnight.
    SELECT make_timestamp(instant) AS peak_at, sum(carried)::BIGINT AS peak_passengers
    FROM (SELECT up AS instant FROM flown UNION SELECT midnight FROM midnights)
    JOIN flown ON up <= instant AND instant < down
    JOIN (SELECT flight_id, count(DISTINCT ticket_no) AS carried FROM boarding_passes GROUP BY ALL) USING (flight_id)
    GROUP BY instant
)
SELECT peak_at::DATE AS full_date, peak_passengers, peak_at
FROM loads
QUALIFY row_number() OVER (PARTITION BY full_date ORDER BY peak_passengers DESC, peak_at) = 1
