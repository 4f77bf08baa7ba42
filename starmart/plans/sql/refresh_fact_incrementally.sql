WITH latest AS (
    SELECT * FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM latest UNION ALL BY NAME SELECT * FROM flights ANTI JOIN latest USING (flight_id)
)
SELECT ticket_no, flight_id, strftime(scheduled_departure AT TIME ZONE 'UTC', '%Y%m%d')::INTEGER AS date_sk, seat_no,
       upper(trim(status, ' ')) AS status, round(amount, 2)::DECIMAL(10, 2) AS amount,
       (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 6e7 AS arrival_delay_minutes,
       if(update_id IS NULL, TIMESTAMP '2020-12-15', TIMESTAMP '2021-03-01') AS load_timestamp
FROM ticket_flights
JOIN merged USING (flight_id)
LEFT JOIN boarding_passes USING (ticket_no, flight_id)
