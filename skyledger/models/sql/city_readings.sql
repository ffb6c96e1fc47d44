-- uses: stg_weather
-- Timed staging rows, once per city-list row of their name.
SELECT city_id, stg_weather.*, api_call_timestamp::DATE AS call_date
FROM stg_weather JOIN cities USING (city_name)
WHERE api_call_timestamp IS NOT NULL
