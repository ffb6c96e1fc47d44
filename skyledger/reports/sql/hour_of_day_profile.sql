-- uses: city_readings
SELECT city_id, hour(api_call_timestamp)::INTEGER AS hour, count(*) AS readings, median(temperature) AS median_temp,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity
FROM city_readings WHERE city_id IS NOT NULL GROUP BY 1, 2
