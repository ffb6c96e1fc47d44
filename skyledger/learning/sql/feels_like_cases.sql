-- uses: stg_weather
-- The readings that get an estimate, without it.
SELECT id, api_call_timestamp >= TIMESTAMP '2024-03-10' AS is_test,
       CASE WHEN feels_like BETWEEN -100 AND 80 THEN feels_like END AS observed
FROM stg_weather
WHERE api_call_timestamp IS NOT NULL AND temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
  AND wind_speed BETWEEN 0 AND 400
