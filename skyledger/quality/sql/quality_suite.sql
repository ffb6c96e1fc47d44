-- uses: null_failures, repeated_keys
WITH declared AS (
    SELECT model, unnest(names) AS column_name, check_name
    FROM (VALUES ('stg_weather', 'unique', ['id']),
                 ('stg_weather', 'not_null', ['id', 'city_name', 'temperature', 'humidity', 'api_call_timestamp']),
                 ('dim_cities', 'unique', ['city_id']),
                 ('dim_cities', 'not_null', ['city_id', 'city_name']),
                 ('dim_time', 'unique', ['time_id']),
                 ('dim_time', 'not_null', ['time_id']),
                 ('fact_weather', 'unique', ['weather_id']),
                 ('fact_weather', 'not_null', ['weather_id', 'city_id', 'time_id', 'temperature', 'humidity']),
                 ('fact_weather', 'relationships', ['city_id', 'time_id'])) AS checks(model, check_name, names)
), found AS (
    SELECT model, column_name, 'not_null' AS check_name, 1 AS failure FROM null_failures
    UNION ALL SELECT model, column_name, 'unique', 1 FROM repeated_keys
    UNION ALL SELECT 'fact_weather', 'city_id', 'relationships', 1
              FROM fact_weather ANTI JOIN dim_cities USING (city_id) WHERE city_id IS NOT NULL
    UNION ALL SELECT 'fact_weather', 'time_id', 'relationships', 1 FROM fact_weather ANTI JOIN dim_time USING (time_id)
)
SELECT model, column_name, check_name, count(failure) AS failures, count(failure) = 0 AS passed
FROM declared LEFT JOIN found USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
