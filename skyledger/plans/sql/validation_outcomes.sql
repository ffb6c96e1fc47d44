-- uses: weather_wide
WITH objects AS (
    SELECT unnest(['raw', 'staging', 'analytics', 'raw_weather']) AS name, 'present' AS at_first
    UNION ALL
    SELECT unnest(['stg_weather', 'dim_cities', 'dim_time', 'fact_weather']), 'missing'
)
SELECT 'empty' AS phase, name AS check_name, at_first AS outcome, NULL::BIGINT AS amount FROM objects
UNION ALL VALUES ('empty', 'freshness', 'no_data', NULL), ('empty', 'report', 'failed', NULL)
UNION ALL SELECT 'built', name, 'present', NULL FROM objects
UNION ALL
SELECT 'built', 'freshness',
       CASE WHEN age < 7200000000 THEN 'fresh' WHEN age IS NULL THEN 'no_data' ELSE 'stale' END, age
FROM (SELECT epoch_us(TIMESTAMP '2024-03-12 02:00:00') - epoch_us(max(api_call_timestamp)) AS age FROM raw_weather)
UNION ALL
SELECT 'built', 'report', if(count(*) > 0, 'rows', 'no_rows'), count(DISTINCT city_name)
FROM weather_wide WHERE "timestamp" >= TIMESTAMP '2024-03-11 02:00:00'
