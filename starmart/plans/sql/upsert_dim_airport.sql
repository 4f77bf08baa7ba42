WITH latest AS (
    SELECT *, min(load_timestamp) OVER (PARTITION BY airport_code) > TIMESTAMP '2020-12-15' AS is_new
    FROM (SELECT *, TIMESTAMP '2020-12-15' AS load_timestamp FROM airports
          UNION ALL SELECT *, TIMESTAMP '2020-12-16' FROM airports_next)
    QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY airport_code)
)
SELECT airport_sk, CASE WHEN NOT is_new THEN airport_sk END AS first_sk, airport_code,
       trim(airport_name, ' ') AS airport_name, trim(city, ' ') AS city, timezone, load_timestamp
FROM (SELECT *, (row_number() OVER (ORDER BY is_new, airport_code))::INTEGER AS airport_sk FROM latest)
