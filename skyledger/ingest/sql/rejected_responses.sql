-- uses: judged_responses
SELECT arrival_seq, city_name, called_at, status_code, reason,
       CASE reason WHEN 'transport' THEN regexp_replace(transport_error, 'access_key=[^&\s]*', 'access_key=***', 'g')
                   WHEN 'api_error' THEN doc ->> '$.error.info' END AS detail
FROM judged_responses WHERE reason IS NOT NULL
