-- uses: due_hours
WITH polled AS (
    SELECT DISTINCT city_name, date_trunc('hour', api_call_timestamp) AS hour
    FROM raw_weather WHERE city_name IS NOT NULL AND api_call_timestamp < TIMESTAMP '2024-03-12'
)
SELECT city_name, count(answered) AS due_hours, count(*) FILTER (answered) AS answered_hours,
       count(*) - count(answered) AS unlisted_hours, avg(answered::INTEGER) AS coverage
FROM due_hours FULL JOIN polled USING (city_name, hour)
GROUP BY city_name
