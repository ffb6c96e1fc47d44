SELECT id, city_name, api_call_timestamp, ingestion_timestamp, source, count(*) OVER reading AS copies
FROM raw_weather
WHERE length(city_name) <= 100 AND api_response IS NOT NULL AND api_call_timestamp IS NOT NULL
  AND ingestion_timestamp IS NOT NULL AND coalesce(length(source), 0) <= 50
WINDOW reading AS (PARTITION BY city_name, api_call_timestamp)
QUALIFY id = min(id) OVER reading
