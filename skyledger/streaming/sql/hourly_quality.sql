-- uses: stg_weather
SELECT date_trunc('hour', ingestion_timestamp) AS ingestion_hour, count(*) AS readings,
       count(*) - count(city_name) AS null_city_name, count(*) - count(api_call_timestamp) AS null_call_time,
       count(*) - count(temperature) AS null_temperature, count(*) - count(humidity) AS null_humidity,
       null_city_name + null_call_time + null_temperature + null_humidity = 0 AS passed
FROM stg_weather GROUP BY 1
