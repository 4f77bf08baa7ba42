WITH described (table_name, row_count, column_name, column_type) AS (
    SELECT 'flights', (SELECT count(*) FROM flights), column_name, column_type
    FROM (DESCRIBE flights)
    UNION ALL
    SELECT 'bookings', (SELECT count(*) FROM bookings), column_name, column_type
    FROM (DESCRIBE bookings)
    UNION ALL
    SELECT 'tickets', (SELECT count(*) FROM tickets), column_name, column_type
    FROM (DESCRIBE tickets)
    UNION ALL
    SELECT 'ticket_flights', (SELECT count(*) FROM ticket_flights), column_name, column_type
    FROM (DESCRIBE ticket_flights)
    UNION ALL
    SELECT 'boarding_passes', (SELECT count(*) FROM boarding_passes), column_name, column_type
    FROM (DESCRIBE boarding_passes)
), cells (table_name, column_name, value) AS (
    SELECT 'flights', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM flights) ON COLUMNS(*))
    UNION ALL
    SELECT 'bookings', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bookings) ON COLUMNS(*))
    UNION ALL
    SELECT 'tickets', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM tickets) ON COLUMNS(*))
    UNION ALL
    SELECT 'ticket_flights', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ticket_flights) ON COLUMNS(*))
    UNION ALL
    SELECT 'boarding_passes', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM boarding_passes) ON COLUMNS(*))
)
SELECT table_name, column_name, row_count, (row_count - coalesce(sum(copies), 0))::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(copies), 0) AS top_count,
       (max(length(value)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM described
LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
