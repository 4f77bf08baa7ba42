WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT flight_id, changed_at, update_id, upper(trim(status, ' ')) AS status FROM flight_updates)
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY flight_id ORDER BY changed_at, update_id)
), changes AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY changed_at, update_id) AS change_no FROM starts
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       avg((epoch_us(b.changed_at) - epoch_us(a.changed_at)) / 6e7) AS mean_minutes
FROM changes a JOIN changes b ON b.flight_id = a.flight_id AND b.change_no = a.change_no + 1
GROUP BY ALL
