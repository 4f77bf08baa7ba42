WITH latest AS (
    SELECT * FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM latest UNION ALL BY NAME SELECT * FROM flights ANTI JOIN latest USING (flight_id)
)
SELECT flight_id, update_id AS last_update_id, flight_no,
       scheduled_departure AT TIME ZONE 'UTC' AS scheduled_departure,
       scheduled_arrival AT TIME ZONE 'UTC' AS scheduled_arrival,
       actual_departure AT TIME ZONE 'UTC' AS actual_departure,
       actual_arrival AT TIME ZONE 'UTC' AS actual_arrival,
       upper(trim(status, ' ')) AS status, aircraft_code, departure_airport, arrival_airport,
       (epoch_us(f.actual_departure) - epoch_us(f.scheduled_departure)) / 6e7 AS departure_delay_minutes,
       (epoch_us(f.actual_arrival) - epoch_us(f.scheduled_arrival)) / 6e7 AS arrival_delay_minutes
FROM merged f
