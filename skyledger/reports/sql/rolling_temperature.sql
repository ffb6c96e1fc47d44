-- uses: series_readings
SELECT id, city_name, api_call_timestamp, count(*) OVER day AS readings, avg(temperature) OVER day AS avg_temp,
       min(temperature) OVER day AS min_temp, max(temperature) OVER day AS max_temp
FROM series_readings
WINDOW day AS (PARTITION BY city_name ORDER BY t RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
