-- uses: series_readings
SELECT city_name, call_hour + to_hours(ahead) AS window_end, count(*) AS readings, avg(temperature) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM series_readings SEMI JOIN cities USING (city_name))
GROUP BY 1, 2
