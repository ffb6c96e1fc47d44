-- uses: judged_responses
-- The responses that an ingest appends to the raw table.
SELECT * FROM judged_responses AS r
WHERE reason IS NULL AND length(city_name) <= 100
  AND NOT EXISTS (SELECT 1 FROM raw_weather WHERE city_name = r.city_name AND api_call_timestamp = r.called_at)
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY city_name, called_at)
