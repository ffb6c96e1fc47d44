WITH days AS (
    SELECT api_call_timestamp::DATE AS call_date,
           coalesce(max(ingestion_timestamp) >= TIMESTAMP '2024-03-11', false) AS rebuilt,
           greatest(count(DISTINCT api_call_timestamp), 1) AS instants
    FROM raw_weather GROUP BY call_date
), day_facts AS (
    SELECT api_call_timestamp::DATE AS call_date, count(*) AS facts
    FROM raw_weather JOIN cities USING (city_name) GROUP BY call_date
)
SELECT call_date, rebuilt, instants, coalesce(facts, 0) AS facts FROM days LEFT JOIN day_facts USING (call_date)
