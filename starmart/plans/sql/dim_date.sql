WITH departures AS (
    SELECT (scheduled_departure AT TIME ZONE 'UTC')::DATE AS full_date, count(*) AS flight_count
    FROM flights GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(least(DATE '2016-01-01', min(full_date)), greatest(DATE '2020-12-30', max(full_date)),
                                  INTERVAL 1 DAY))::DATE AS full_date
    FROM departures
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_sk, full_date, year(full_date)::INTEGER AS year,
       month(full_date)::INTEGER AS month, day(full_date)::INTEGER AS day, isodow(full_date)::INTEGER AS day_of_week,
       rpad(dayname(full_date), 9, ' ') AS day_name, rpad(monthname(full_date), 9, ' ') AS month_name,
       isodow(full_date) > 5 AS is_weekend
FROM days
