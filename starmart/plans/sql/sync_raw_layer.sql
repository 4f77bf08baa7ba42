WITH raw_tickets AS (
    SELECT * REPLACE (CASE WHEN trim(contact_data, e' \t\n\r') <> 'null' THEN contact_data END AS contact_data)
    FROM tickets
), described AS (
    SELECT 'airports' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE airports)
    UNION ALL SELECT 'aircrafts' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE aircrafts)
    UNION ALL SELECT 'seats' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE seats)
    UNION ALL SELECT 'flights' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE flights)
    UNION ALL SELECT 'bookings' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE bookings)
    UNION ALL SELECT 'tickets' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE tickets)
    UNION ALL SELECT 'ticket_flights' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE ticket_flights)
    UNION ALL SELECT 'boarding_passes' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE boarding_passes)
), counted AS (
    SELECT 'airports' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM airports
    UNION ALL BY NAME
    SELECT 'aircrafts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM aircrafts
    UNION ALL BY NAME
    SELECT 'seats' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM seats
    UNION ALL BY NAME
    SELECT 'flights' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM flights
    UNION ALL BY NAME
    SELECT 'bookings' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bookings
    UNION ALL BY NAME
    SELECT 'tickets' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_tickets
    UNION ALL BY NAME
    SELECT 'ticket_flights' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ticket_flights
    UNION ALL BY NAME
    SELECT 'boarding_passes' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM boarding_passes
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal,
       CASE WHEN column_name = 'contact_data' THEN 'jsonb'
            WHEN column_type = 'VARCHAR' THEN 'text'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp with time zone'
            WHEN column_type LIKE 'DECIMAL%' THEN 'numeric'
            ELSE lower(column_type)
       END AS data_type,
       ordinal = 1 OR (ordinal = 2 AND table_name IN ('seats', 'ticket_flights', 'boarding_passes')) AS required,
       row_count, row_count - filled AS null_count
FROM described
JOIN (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
    USING (table_name, column_name)
