-- uses: series_readings
-- The held-out cases, without their forecasts.
WITH hours AS (
    SELECT city_name, call_hour, avg(temperature) AS mean
    FROM series_readings WHERE temperature BETWEEN -90 AND 60 GROUP BY ALL
)
SELECT target.city_name, target.call_hour AS target_hour, earlier.mean AS earlier_value, target.mean AS actual
FROM hours AS target
JOIN hours AS earlier ON earlier.city_name = target.city_name AND earlier.call_hour = target.call_hour - INTERVAL 3 HOUR
WHERE target.call_hour >= TIMESTAMP '2024-03-10'
