WITH legs AS (
    SELECT *, coalesce(lag(arrival_airport) OVER travel = departure_airport
                       AND (epoch_us(scheduled_departure) - epoch_us(lag(scheduled_arrival) OVER travel)) / 6e7
                           BETWEEN 0 AND 1440, false) AS continues,
           row_number() OVER travel AS leg_no
    FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) JOIN flights USING (flight_id)
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
      AND scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL
    WINDOW travel AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)
), stitched AS (
    SELECT arg_min(departure_airport, leg_no) AS origin, arg_max(arrival_airport, leg_no) AS destination,
           count(*) AS leg_count,
           (epoch_us(arg_max(scheduled_arrival, leg_no)) - epoch_us(min(scheduled_departure))) / 6e7 AS duration
    FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY ticket_no ORDER BY leg_no) AS journey FROM legs)
    GROUP BY ticket_no, journey
)
SELECT origin, destination, count(*) AS journeys, count(*) FILTER (leg_count = 1) AS nonstop,
       avg(duration) AS mean_minutes
FROM stitched
GROUP BY ALL
