WITH last_calls AS (
    SELECT 'all' AS scope, NULL AS city_name, max(api_call_timestamp) AS last_call FROM raw_weather
    UNION ALL
    SELECT 'city', city_name, max(api_call_timestamp)
    FROM poll_list LEFT JOIN raw_weather USING (city_name)
    WHERE listed_from <= TIMESTAMP '2024-03-12' AND coalesce(listed_until > TIMESTAMP '2024-03-12', true)
    GROUP BY city_name
)
SELECT *, (epoch_us(TIMESTAMP '2024-03-12') - epoch_us(last_call)) / 1e6 AS age_seconds,
       CASE WHEN age_seconds < 7200 THEN 'fresh' WHEN age_seconds >= 7200 THEN 'stale' ELSE 'no_data' END AS status
FROM last_calls
