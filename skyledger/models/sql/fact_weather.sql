-- uses: city_readings
SELECT md5(concat(id, api_call_timestamp)) AS weather_id, city_id, md5(api_call_timestamp::VARCHAR) AS time_id,
       temperature, feels_like, humidity, pressure, wind_speed, wind_direction, precipitation, cloud_cover,
       uv_index, visibility, weather_description, ingestion_timestamp
FROM city_readings
