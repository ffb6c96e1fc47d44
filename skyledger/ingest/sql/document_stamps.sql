-- uses: judged_responses
-- The extracted documents, without their text, whose spacing is not fixed.
SELECT arrival_seq, city_name,
       regexp_replace(strftime(called_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', '') AS call_time_text,
       status_code, list_unique(list_append(json_keys(doc), '_metadata'))::INTEGER AS top_level_keys
FROM judged_responses WHERE reason IS NULL
