SELECT * FROM raw_weather
WHERE city_name = 'Port Quelvarra'
  AND ingestion_timestamp >= TIMESTAMP '2024-03-04 06:00:00' AND ingestion_timestamp < TIMESTAMP '2024-03-08 18:00:00'
