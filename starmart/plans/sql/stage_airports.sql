SELECT airport_code, trim(airport_name, ' ') AS airport_name, trim(city, ' ') AS city, coordinates, timezone,
       TIMESTAMP '2020-12-15' AS load_timestamp
FROM airports
