-- uses: raw_objects, metadata_problems
WITH dropped AS (
    SELECT r.id, city_name, coalesce(api_call_timestamp, try_cast(metadata_text AS TIMESTAMP)) AS call_time,
           if(json_type(doc, '$._metadata.city_name') = 'VARCHAR', doc ->> '$._metadata.city_name', NULL) AS stated,
           if(json_type(doc, '$.location.name') = 'VARCHAR', doc ->> '$.location.name', NULL) AS answered
    FROM raw_objects AS r
    LEFT JOIN metadata_problems AS p ON p.id = r.id AND column_name = 'api_call_timestamp' AND problem = 'no_column'
    WHERE api_call_timestamp IS NULL OR NOT EXISTS (SELECT 1 FROM cities WHERE city_name = r.city_name)
), named AS (
    SELECT id, CASE WHEN city_name IN (SELECT city_name FROM cities) THEN city_name
                    WHEN stated IN (SELECT city_name FROM cities) THEN stated
                    WHEN answered IN (SELECT city_name FROM cities) THEN answered END AS known_name, call_time
    FROM dropped
), judged AS (
    SELECT *, CASE WHEN call_time IS NULL THEN 'no_time'
                   WHEN known_name IS NULL THEN 'no_city'
                   WHEN id > min(id) OVER (PARTITION BY known_name, call_time)
                     OR EXISTS (FROM raw_weather WHERE city_name = known_name AND api_call_timestamp = call_time)
                   THEN 'duplicate' ELSE 'recovered' END AS status
    FROM named
)
SELECT *, (SELECT count(*) FROM cities WHERE city_name = known_name AND status = 'recovered') AS facts_added,
       CASE WHEN status = 'recovered' THEN md5(concat(id, call_time)) END AS weather_id
FROM judged
