-- The stored fact table is the one that was built on 2024-03-11.
WITH counted AS (
    SELECT api_call_timestamp::DATE AS call_date,
           coalesce(ingestion_timestamp < TIMESTAMP '2024-03-11', true) AS built,
           (SELECT count(*) FROM cities WHERE city_name = r.city_name AND r.api_call_timestamp IS NOT NULL) AS facts
    FROM raw_weather AS r
)
SELECT call_date, count(*) AS readings, count(*) FILTER (facts = 0) AS dropped,
       sum(greatest(facts - 1, 0))::BIGINT AS doubled, sum(facts)::BIGINT AS expected_facts,
       sum(IF(built, facts, 0))::BIGINT AS stored_facts, expected_facts = stored_facts AS balanced
FROM counted GROUP BY call_date
