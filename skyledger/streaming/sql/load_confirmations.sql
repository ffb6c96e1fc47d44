-- uses: judged_responses
SELECT arrival_seq, a.city_name, called_at, id AS raw_id,
       CASE WHEN id IS NULL THEN 'missing' WHEN ingestion_timestamp < called_at + INTERVAL 2 HOUR THEN 'on_time'
            ELSE 'late' END AS status
FROM judged_responses AS a
LEFT JOIN raw_weather AS r ON r.city_name = a.city_name AND api_call_timestamp = called_at
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY id) = 1
