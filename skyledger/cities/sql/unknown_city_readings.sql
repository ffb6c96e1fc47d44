SELECT city_name, count(*) AS readings, count(*) / (SELECT count(*) FROM raw_weather) AS share,
       min(api_call_timestamp) AS first_call, max(api_call_timestamp) AS last_call
FROM raw_weather ANTI JOIN cities USING (city_name)
GROUP BY city_name
