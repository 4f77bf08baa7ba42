SELECT *, TIMESTAMP '2020-12-15' AS load_timestamp FROM tickets
UNION ALL
SELECT *, TIMESTAMP '2020-12-16' FROM tickets_next ANTI JOIN tickets USING (ticket_no)
