WITH booked AS (
    SELECT passenger_id, date_trunc('month', book_date)::DATE AS active_month,
           min(date_trunc('month', book_date)::DATE) OVER (PARTITION BY passenger_id) AS cohort_month
    FROM tickets JOIN bookings USING (book_ref)
    WHERE passenger_id IS NOT NULL AND book_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT passenger_id) AS cohort_size FROM booked GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_later,
       count(DISTINCT passenger_id) AS active_passengers, cohort_size,
       count(DISTINCT passenger_id) / cohort_size AS retention
FROM booked JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
