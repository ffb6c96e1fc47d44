-- uses: stg_weather, dim_cities, dim_time, fact_weather
WITH checked AS (
    SELECT 'stg_weather' AS model, * FROM (
        UNPIVOT (SELECT id::VARCHAR AS row_ref,
                        COLUMNS(['id', 'city_name', 'temperature', 'humidity', 'api_call_timestamp']) IS NULL
                 FROM stg_weather) ON COLUMNS(* EXCLUDE row_ref))
    UNION ALL
    SELECT 'dim_cities', * FROM (
        UNPIVOT (SELECT city_name AS row_ref, COLUMNS(['city_id', 'city_name']) IS NULL FROM dim_cities)
        ON COLUMNS(* EXCLUDE row_ref))
    UNION ALL
    SELECT 'dim_time', NULL, 'time_id', time_id IS NULL FROM dim_time
    UNION ALL
    SELECT 'fact_weather', * FROM (
        UNPIVOT (SELECT weather_id AS row_ref,
                        COLUMNS(['weather_id', 'city_id', 'time_id', 'temperature', 'humidity']) IS NULL
                 FROM fact_weather) ON COLUMNS(* EXCLUDE row_ref))
)
SELECT model, name AS column_name, row_ref FROM checked WHERE value
