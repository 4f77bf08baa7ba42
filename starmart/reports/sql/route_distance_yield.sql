WITH parsed AS (
    SELECT airport_code,
           regexp_extract(replace(coordinates, ' ', ''), '^\(([-+]?[\d.]+),([-+]?[\d.]+)\)$', ['x', 'y']) AS p
    FROM airports
), points AS (
    SELECT airport_code, radians(x) AS lon, radians(y) AS lat
    FROM (SELECT airport_code, TRY_CAST(p.x AS DOUBLE) AS x, TRY_CAST(p.y AS DOUBLE) AS y FROM parsed)
    WHERE abs(x) <= 180 AND abs(y) <= 90
), measured AS (
    SELECT flight_id, departure_airport, arrival_airport, range_km,
           2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ^ 2
                                         + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) AS distance_km
    FROM flights
    JOIN points a ON a.airport_code = departure_airport
    JOIN points b ON b.airport_code = arrival_airport
    LEFT JOIN aircrafts USING (aircraft_code)
)
SELECT departure_airport, arrival_airport, distance_km, count(DISTINCT flight_id) AS flight_count,
       count(DISTINCT flight_id) FILTER (range_km < distance_km) AS beyond_range, count(amount) AS segments,
       avg(round(amount, 2)) / nullif(distance_km, 0) AS yield_per_km
FROM measured LEFT JOIN ticket_flights USING (flight_id)
GROUP BY departure_airport, arrival_airport, distance_km
