SELECT departure_airport, date_trunc('month', scheduled_departure AT TIME ZONE 'UTC')::DATE AS month_start,
       count(*) AS flight_count, count(*) FILTER (upper(trim(status, ' ')) = 'CANCELLED') AS cancelled,
       count(actual_departure) AS departed, count(*) FILTER (delay <= 15) AS on_time, avg(delay) AS mean_delay_minutes,
       sum(delay * sold) / nullif(sum(sold) FILTER (delay IS NOT NULL), 0) AS passenger_delay_minutes
FROM (SELECT *, (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 6e7 AS delay,
             (SELECT count(DISTINCT ticket_no) FROM ticket_flights s WHERE s.flight_id = f.flight_id) AS sold
      FROM flights f)
WHERE departure_airport IS NOT NULL AND scheduled_departure IS NOT NULL
GROUP BY departure_airport, month_start
