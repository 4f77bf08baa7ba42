SELECT passenger_id, row_number() OVER (ORDER BY min(delivery), passenger_id) AS passenger_sk, min(delivery) AS load_no
FROM (SELECT passenger_id, 1 AS delivery FROM tickets UNION ALL SELECT passenger_id, 2 FROM tickets_next)
WHERE passenger_id IS NOT NULL
GROUP BY passenger_id
