-- uses: new_responses, current_conditions
-- The rows that streaming the responses adds to the raw table, without their ids, which are not fixed.
SELECT new_responses.city_name, called_at AS api_call_timestamp, called_at AS ingestion_timestamp,
       'primary_api' AS source, temperature
FROM new_responses JOIN current_conditions USING (arrival_seq)
