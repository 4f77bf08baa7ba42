SELECT departure_airport,
       (row_number() OVER (PARTITION BY departure_airport ORDER BY flight_count DESC, passenger_id))::INTEGER AS place,
       passenger_id, flight_count
FROM (SELECT departure_airport, passenger_id, count(DISTINCT flight_id) AS flight_count
      FROM boarding_passes JOIN flights USING (flight_id) JOIN tickets USING (ticket_no)
      WHERE passenger_id <> '0000 000000' AND departure_airport IS NOT NULL AND actual_departure IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
