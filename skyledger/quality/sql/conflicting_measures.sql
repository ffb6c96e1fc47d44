-- uses: series_readings
SELECT city_name, api_call_timestamp, column_name, count(*) AS copies, count(*) - count(value) AS null_copies,
       first(value ORDER BY id) AS first_value, min(value) AS min_value, max(value) AS max_value
FROM series_readings
UNPIVOT INCLUDE NULLS (value FOR column_name IN (temperature, feels_like, humidity, pressure, wind_speed,
                                                 precipitation, cloud_cover, uv_index, visibility, latitude, longitude))
GROUP BY city_name, api_call_timestamp, column_name
HAVING count(DISTINCT [value]) > 1
