-- uses: document_envelopes
-- The rows that loading the queue adds, without their ids, which are not fixed.
SELECT * EXCLUDE (valid), 'primary_api' AS source
FROM document_envelopes AS d
WHERE batch_id NOT IN (SELECT batch_id FROM document_envelopes WHERE NOT valid)
  AND NOT EXISTS (SELECT 1 FROM raw_weather WHERE city_name = d.city_name AND api_call_timestamp = d.api_call_timestamp)
QUALIFY row_number() OVER (PARTITION BY city_name, api_call_timestamp ORDER BY batch_id, document_seq) = 1
