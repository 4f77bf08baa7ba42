WITH zoned AS MATERIALIZED (
    -- DuckDB also knows some abbreviations and SystemV names that are not IANA zones.
    SELECT airport_code, timezone AS zone_name FROM airports
    WHERE timezone IN (SELECT name FROM pg_timezone_names()) AND timezone NOT LIKE 'SystemV/%'
      AND (length(timezone) <> 3 OR timezone IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK',
                                                 'UCT', 'UTC', 'WET'))
), movements AS (
    SELECT airport_code, is_departure, timezone(zone_name, instant) AS wall_clock
    FROM (SELECT departure_airport AS airport_code, scheduled_departure AS instant, true AS is_departure FROM flights
          UNION ALL SELECT arrival_airport, scheduled_arrival, false FROM flights)
    JOIN zoned USING (airport_code)
    WHERE instant IS NOT NULL
)
SELECT airport_code, isodow(wall_clock)::INTEGER AS day_of_week, hour(wall_clock)::INTEGER AS local_hour,
       count(*) FILTER (is_departure) AS departures, count(*) FILTER (NOT is_departure) AS arrivals
FROM movements
GROUP BY ALL
