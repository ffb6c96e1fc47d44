-- uses: stg_weather
-- The cities that are clustered, without their cluster.
SELECT city_name, avg(temperature) AS avg_temp, stddev_pop(temperature) AS stddev_temp, avg(humidity) AS avg_humidity
FROM stg_weather WHERE city_name IS NOT NULL AND temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
GROUP BY city_name HAVING count(*) >= 24
