-- uses: series_readings
SELECT city_name, id, api_call_timestamp, temperature, humidity, wind_speed, weather_description
FROM series_readings QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY t DESC, id) = 1
