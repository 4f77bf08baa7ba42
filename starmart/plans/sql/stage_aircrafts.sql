SELECT aircraft_code,
       CASE WHEN NOT starts_with(model, '{') THEN model
            WHEN json_valid(model)
            THEN list_reverse(json_extract_string(model, '$.*'))[list_position(list_reverse(json_keys(model)), 'en')]
       END AS model,
       range_km, TIMESTAMP '2020-12-15' AS load_timestamp
FROM aircrafts
