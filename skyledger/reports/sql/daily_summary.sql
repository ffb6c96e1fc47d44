-- uses: city_readings
SELECT city_id, call_date, count(*) AS readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, max(wind_speed) AS max_wind_speed,
       max(precipitation) AS max_precipitation,
       first(weather_description ORDER BY alike DESC, weather_description) AS usual_description
FROM (SELECT *, count(weather_description) OVER (PARTITION BY city_id, call_date, weather_description) AS alike
      FROM city_readings WHERE city_id IS NOT NULL)
GROUP BY city_id, call_date
