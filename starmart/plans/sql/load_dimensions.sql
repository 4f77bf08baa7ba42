WITH delivered (dimension, load_no, natural_key) AS (
    SELECT 'dim_airport', 1, airport_code FROM airports
    UNION ALL SELECT 'dim_airport', 2, airport_code FROM airports_next
    UNION ALL SELECT 'dim_aircraft', 1, aircraft_code FROM aircrafts
    UNION ALL SELECT 'dim_aircraft', 2, aircraft_code FROM aircrafts_next
    UNION ALL SELECT 'dim_passenger', 1, passenger_id FROM tickets
    UNION ALL SELECT 'dim_passenger', 2, passenger_id FROM tickets_next
), members AS (
    -- Each row without a key is a member of its own.
    SELECT dimension, count(*) FILTER (load_no = 1) AS first_rows, count(*) FILTER (load_no = 2) AS second_rows
    FROM (SELECT *, CASE WHEN natural_key IS NULL THEN row_number() OVER () END AS keyless FROM delivered)
    GROUP BY dimension, natural_key, keyless
), counted AS (
    SELECT dimension, count(first_rows) AS in_either, count(*) FILTER (first_rows > 0) AS in_first,
           count(*) FILTER (second_rows > 0) AS in_second, count(*) FILTER (second_rows > 1) AS repeated_keys
    FROM (VALUES ('dim_airport'), ('dim_aircraft'), ('dim_passenger')) AS dimensions (dimension)
    LEFT JOIN members USING (dimension)
    GROUP BY dimension
)
SELECT 1 AS load_no, dimension, in_first AS inserted, 0 AS overwritten, 0 AS kept, in_first AS total_rows FROM counted
UNION ALL
SELECT 2, dimension, in_either - in_first, in_first + in_second - in_either, in_either - in_second, in_either
FROM counted
