-- uses: stg_weather
-- Staging rows that belong to some name's time series.
SELECT *, api_call_timestamp AS t, date_trunc('hour', api_call_timestamp) AS call_hour
FROM stg_weather
WHERE city_name IS NOT NULL AND api_call_timestamp IS NOT NULL
