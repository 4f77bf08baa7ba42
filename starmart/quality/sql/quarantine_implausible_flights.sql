SELECT flight_id, concat_ws(',',
           CASE WHEN scheduled_departure IS NULL OR scheduled_arrival IS NULL THEN 'no_schedule' END,
           CASE WHEN scheduled_arrival <= scheduled_departure THEN 'schedule_order' END,
           CASE WHEN actual_arrival <= actual_departure THEN 'actual_order' END,
           CASE WHEN cleaned = 'ARRIVED' AND actual_arrival - actual_departure IS NULL THEN 'missing_actual' END,
           CASE WHEN cleaned NOT IN ('SCHEDULED', 'ON TIME', 'DELAYED', 'DEPARTED', 'ARRIVED', 'CANCELLED')
                THEN 'unknown_status' END) AS reasons
FROM (SELECT *, coalesce(upper(trim(status, ' ')), '') AS cleaned FROM flights)
WHERE reasons <> ''
