-- uses: raw_objects
WITH members AS (
    SELECT id, name, held,
           CASE WHEN json_type(doc, '$._metadata.' || name) = 'VARCHAR' THEN doc ->> ('$._metadata.' || name) END AS t
    FROM (SELECT id, doc, unnest(['city_name', 'api_call_timestamp', 'ingestion_timestamp']) AS name,
                 unnest([city_name, api_call_timestamp::VARCHAR, ingestion_timestamp::VARCHAR]) AS held
          FROM raw_objects)
), compared AS (
    SELECT *, CASE WHEN name = 'city_name' THEN t
                   WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?') AND t >= '0001'
                   THEN try_cast(t AS TIMESTAMP)::VARCHAR END AS stated
    FROM members
)
SELECT id, name AS column_name,
       CASE WHEN stated IS NULL THEN 'no_metadata' WHEN held IS NULL THEN 'no_column' ELSE 'different' END AS problem,
       t AS metadata_text
FROM compared WHERE coalesce(held <> stated, true)
