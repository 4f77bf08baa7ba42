SELECT book_ref, book_date, TRY_CAST(round(total_amount, 2) AS DECIMAL(10, 2)) AS total_amount,
       TIMESTAMP '2020-12-15' AS load_timestamp
FROM bookings
