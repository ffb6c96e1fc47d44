-- uses: fact_weather
SELECT weather_id, city_id, time_id, temperature, humidity,
       least(greatest(coalesce(ingestion_timestamp::DATE - DATE '2024-03-08', 0), 0), 3)::INTEGER AS increment_no
FROM fact_weather
