-- uses: document_envelopes
SELECT document_seq, batch_id,
       CASE WHEN city_name IS NULL THEN 'no_city_name' WHEN api_call_timestamp IS NULL THEN 'no_api_call_timestamp'
            WHEN ingestion_timestamp IS NULL THEN 'no_ingestion_timestamp' ELSE 'city_name_too_long' END AS problem
FROM document_envelopes WHERE NOT valid
