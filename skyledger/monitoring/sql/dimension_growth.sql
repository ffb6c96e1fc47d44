-- The exact counts that the sketches estimate.
WITH days AS (
    SELECT api_call_timestamp::DATE AS call_date, count(*) AS readings, count(DISTINCT city_name) AS day_names,
           count(DISTINCT api_call_timestamp) AS day_instants
    FROM raw_weather WHERE api_call_timestamp IS NOT NULL GROUP BY 1
)
SELECT *,
       (SELECT count(DISTINCT city_name) FROM raw_weather WHERE api_call_timestamp::DATE <= call_date) AS names_so_far,
       (sum(day_instants) OVER (ORDER BY call_date))::BIGINT AS instants_so_far
FROM days
