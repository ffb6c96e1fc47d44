-- Every hour at which a name was due, and whether it got a reading.
WITH due AS (
    SELECT DISTINCT city_name, hour
    FROM (SELECT *, unnest(range(date_trunc('hour', listed_from), TIMESTAMP '2024-03-12', INTERVAL 1 HOUR)) AS hour
          FROM poll_list)
    WHERE listed_from <= hour AND coalesce(listed_until > hour, true)
)
SELECT *, EXISTS (SELECT 1 FROM raw_weather
                  WHERE city_name = due.city_name AND date_trunc('hour', api_call_timestamp) = hour) AS answered
FROM due
