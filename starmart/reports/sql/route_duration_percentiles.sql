SELECT departure_airport, arrival_airport, count(*) AS flight_count, quantile_cont(duration, 0.5) AS p50_minutes,
       quantile_cont(duration, 0.9) AS p90_minutes, quantile_cont(duration, 0.99) AS p99_minutes
FROM (SELECT *, (epoch_us(actual_arrival) - epoch_us(actual_departure)) / 6e7 AS duration FROM flights)
WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND duration > 0
GROUP BY ALL
