-- uses: series_readings
WITH observed AS (
    SELECT city_name, call_hour, count(*) AS n, avg(temperature) AS mean
    FROM series_readings WHERE temperature BETWEEN -90 AND 60 GROUP BY ALL
), hours AS (
    SELECT city_name, unnest(generate_series(min(call_hour), max(call_hour), INTERVAL 1 HOUR)) AS call_hour
    FROM observed GROUP BY city_name
), framed AS (
    SELECT hours.*, a.n, a.mean, b.mean - a.mean AS rise, date_diff('hour', a.call_hour, hours.call_hour) AS step,
           date_diff('hour', a.call_hour, b.call_hour) AS steps
    FROM hours
    ASOF JOIN observed AS a ON a.city_name = hours.city_name AND a.call_hour <= hours.call_hour
    ASOF JOIN observed AS b ON b.city_name = hours.city_name AND b.call_hour >= hours.call_hour
)
SELECT city_name, call_hour, if(steps = 0, n, 0) AS readings,
       CASE WHEN steps = 0 THEN mean WHEN steps <= 7 THEN mean + rise * step / steps END AS temperature,
       CASE WHEN steps = 0 THEN 'observed' WHEN steps <= 7 THEN 'filled' ELSE 'missing' END AS origin
FROM framed
