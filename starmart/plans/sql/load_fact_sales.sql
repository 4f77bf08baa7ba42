WITH fares AS (
    SELECT ticket_no, sum(round(amount, 2)) AS fares FROM ticket_flights GROUP BY ALL
), sold AS (
    SELECT b.book_ref, ticket_no, strftime(book_date, '%Y%m%d')::INTEGER AS date_sk, passenger_id,
           coalesce(fares, 0)::DECIMAL(20, 2) AS fare_total, (greatest(fare_total, 0) * 100)::HUGEINT AS paid,
           if(abs(round(total_amount, 2)) <= 99999999.99, (round(total_amount, 2) * 100)::HUGEINT, NULL) AS total
    FROM bookings b LEFT JOIN tickets USING (book_ref) LEFT JOIN fares USING (ticket_no)
), weighed AS (
    SELECT *, if(max(paid) OVER (PARTITION BY book_ref) = 0, 1, paid) AS weight FROM sold
), cut AS (
    SELECT *, abs(total) * weight // sum(weight) OVER booking AS cents,
           abs(total) * weight % sum(weight) OVER booking AS lost
    FROM weighed WINDOW booking AS (PARTITION BY book_ref)
)
SELECT book_ref, ticket_no, date_sk, passenger_id, fare_total,
       ((sign(total) * (cents + (row_number() OVER (PARTITION BY book_ref ORDER BY lost DESC, ticket_no)
                                 <= abs(total) - sum(cents) OVER (PARTITION BY book_ref))::INTEGER))::BIGINT
        * 0.01)::DECIMAL(10, 2) AS charged_amount
FROM cut
