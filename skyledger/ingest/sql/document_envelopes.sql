-- The queued documents with the city and times that their metadata states.
WITH members AS (
    SELECT *, CASE WHEN json_type(doc, '$._metadata.city_name') = 'VARCHAR'
                   THEN doc ->> '$._metadata.city_name' END AS city_name,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?') AND t >= '0001'
                 THEN try_cast(t AS TIMESTAMP) END
            FOR t IN [doc ->> '$._metadata.api_call_timestamp', doc ->> '$._metadata.ingestion_timestamp']] AS times
    FROM (SELECT *, try_cast(document_json AS JSON) AS doc FROM load_documents)
)
SELECT document_seq, batch_id, city_name, document_json AS api_response,
       times[1] AS api_call_timestamp, times[2] AS ingestion_timestamp,
       coalesce(length(city_name) <= 100 AND list_count(times) = 2, false) AS valid
FROM members
