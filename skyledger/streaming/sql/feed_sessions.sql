WITH calls AS (
    SELECT city_name, api_call_timestamp AS t,
           coalesce(t < lag(t) OVER (PARTITION BY city_name ORDER BY t) + INTERVAL 2 HOUR, false) AS goes_on
    FROM raw_weather WHERE city_name IS NOT NULL AND t IS NOT NULL
)
SELECT city_name, min(t) AS first_call, max(t) AS last_call, max(t) + INTERVAL 2 HOUR AS stale_at, count(*) AS readings
FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY city_name ORDER BY t) AS session FROM calls)
GROUP BY city_name, session
