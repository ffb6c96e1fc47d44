SELECT coalesce(source, 'primary_api') AS source, count(*) AS row_count,
       count(*) - count(ingestion_timestamp) AS null_ingestion_times, min(id) AS min_id, max(id) AS max_id
FROM raw_weather GROUP BY 1
