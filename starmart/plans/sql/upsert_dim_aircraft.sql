WITH latest AS (
    SELECT *, min(load_timestamp) OVER (PARTITION BY aircraft_code) > TIMESTAMP '2020-12-15' AS is_new
    FROM (SELECT *, TIMESTAMP '2020-12-15' AS load_timestamp FROM aircrafts
          UNION ALL SELECT *, TIMESTAMP '2020-12-16' FROM aircrafts_next)
    QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY aircraft_code)
)
SELECT aircraft_sk, CASE WHEN NOT is_new THEN aircraft_sk END AS first_sk, aircraft_code,
       CASE WHEN NOT starts_with(model, '{') THEN model
            WHEN json_valid(model)
            THEN list_reverse(json_extract_string(model, '$.*'))[list_position(list_reverse(json_keys(model)), 'en')]
       END AS model,
       range_km, load_timestamp
FROM (SELECT *, (row_number() OVER (ORDER BY is_new, aircraft_code))::INTEGER AS aircraft_sk FROM latest)
