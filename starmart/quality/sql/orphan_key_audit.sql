WITH audit (child_table, child_key, child_rows, null_rows, orphan_rows, orphan_keys) AS (
    SELECT 'tickets', 'book_ref', count(*), count(*) - count(k), count(*) FILTER (is_orphan),
           count(DISTINCT k) FILTER (is_orphan)
    FROM (SELECT k, k IS NOT NULL AND k NOT IN (SELECT book_ref FROM bookings) AS is_orphan
          FROM (SELECT book_ref AS k FROM tickets))
    UNION ALL
    SELECT 'ticket_flights', 'ticket_no', count(*), count(*) - count(k), count(*) FILTER (is_orphan),
           count(DISTINCT k) FILTER (is_orphan)
    FROM (SELECT k, k IS NOT NULL AND k NOT IN (SELECT ticket_no FROM tickets) AS is_orphan
          FROM (SELECT ticket_no AS k FROM ticket_flights))
    UNION ALL
    SELECT 'ticket_flights', 'flight_id', count(*), count(*) - count(k), count(*) FILTER (is_orphan),
           count(DISTINCT k) FILTER (is_orphan)
    FROM (SELECT k, k IS NOT NULL AND k NOT IN (SELECT flight_id FROM flights) AS is_orphan
          FROM (SELECT flight_id AS k FROM ticket_flights))
    UNION ALL
    SELECT 'boarding_passes', 'ticket_no,flight_id', count(*), count(*) - count(k), count(*) FILTER (is_orphan),
           count(DISTINCT k) FILTER (is_orphan)
    FROM (SELECT k, k IS NOT NULL AND k NOT IN (SELECT flight_id || ' ' || ticket_no FROM ticket_flights) AS is_orphan
          FROM (SELECT flight_id || ' ' || ticket_no AS k FROM boarding_passes))
    UNION ALL
    SELECT 'flights', 'aircraft_code', count(*), count(*) - count(k), count(*) FILTER (is_orphan),
           count(DISTINCT k) FILTER (is_orphan)
    FROM (SELECT k, k IS NOT NULL AND k NOT IN (SELECT aircraft_code FROM aircrafts) AS is_orphan
          FROM (SELECT aircraft_code AS k FROM flights))
    UNION ALL
    SELECT 'seats', 'aircraft_code', count(*), count(*) - count(k), count(*) FILTER (is_orphan),
           count(DISTINCT k) FILTER (is_orphan)
    FROM (SELECT k, k IS NOT NULL AND k NOT IN (SELECT aircraft_code FROM aircrafts) AS is_orphan
          FROM (SELECT aircraft_code AS k FROM seats))
    UNION ALL
    SELECT 'flights', 'departure_airport', count(*), count(*) - count(k), count(*) FILTER (is_orphan),
           count(DISTINCT k) FILTER (is_orphan)
    FROM (SELECT k, k IS NOT NULL AND k NOT IN (SELECT airport_code FROM airports) AS is_orphan
          FROM (SELECT departure_airport AS k FROM flights))
    UNION ALL
    SELECT 'flights', 'arrival_airport', count(*), count(*) - count(k), count(*) FILTER (is_orphan),
           count(DISTINCT k) FILTER (is_orphan)
    FROM (SELECT k, k IS NOT NULL AND k NOT IN (SELECT airport_code FROM airports) AS is_orphan
          FROM (SELECT arrival_airport AS k FROM flights))
)
SELECT * FROM audit
