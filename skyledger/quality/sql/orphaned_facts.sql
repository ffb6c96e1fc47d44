-- uses: fact_weather
WITH older AS (SELECT * FROM raw_weather WHERE coalesce(ingestion_timestamp < TIMESTAMP '2024-03-11', true))
SELECT 'city_id' AS column_name, weather_id, city_id::VARCHAR AS missing_value
FROM fact_weather ANTI JOIN (SELECT city_id FROM cities SEMI JOIN older USING (city_name)) USING (city_id)
WHERE city_id IS NOT NULL
UNION ALL
SELECT 'time_id', weather_id, time_id
FROM fact_weather ANTI JOIN older ON time_id = md5(api_call_timestamp::VARCHAR)
