-- uses: dim_cities, dim_time, fact_weather
SELECT model, column_name, key_value, count(*) AS occurrences
FROM (SELECT 'stg_weather', 'id', id::VARCHAR FROM raw_weather
      UNION ALL
      SELECT 'stg_weather', 'natural_key', city_name || '|' || strftime(api_call_timestamp, '%Y-%m-%d %H:%M:%S.%f')
      FROM raw_weather
      UNION ALL SELECT 'dim_cities', 'city_id', city_id::VARCHAR FROM dim_cities
      UNION ALL SELECT 'dim_time', 'time_id', time_id FROM dim_time
      UNION ALL SELECT 'fact_weather', 'weather_id', weather_id FROM fact_weather) AS k(model, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
