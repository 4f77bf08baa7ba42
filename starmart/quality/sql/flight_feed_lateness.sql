WITH received AS (
    SELECT update_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
           epoch_us(received_at) AS received, epoch_us(changed_at) AS changed,
           row_number() OVER message AS turn, epoch_us(first(received_at) OVER message) AS first_received
    FROM flight_update_receipts JOIN (SELECT DISTINCT update_id, changed_at FROM flight_updates) USING (update_id)
    WHERE received_at IS NOT NULL
    WINDOW message AS (PARTITION BY update_id ORDER BY received_at, receipt_id)
), measured AS (
    SELECT 'transit' AS measure, day, (received - changed) / 6e7 AS minutes FROM received WHERE turn = 1
    UNION ALL
    SELECT 'disorder', day,
           greatest(0, max(changed) OVER (ORDER BY received RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - changed) / 6e7
    FROM received WHERE turn = 1
    UNION ALL
    SELECT 'redelivery', day, (received - first_received) / 6e7 FROM received WHERE turn > 1
)
SELECT measure, period, count(*) AS receipts, count(*) FILTER (minutes > 60) AS over_one_hour,
       list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS p50_minutes,
       list(minutes ORDER BY minutes)[(99 * count(*) + 99) // 100] AS p99_minutes, max(minutes) AS max_minutes
FROM (SELECT measure, unnest([day, 'all']) AS period, minutes FROM measured)
GROUP BY measure, period
