SELECT md5(t::VARCHAR) AS time_id, t AS "timestamp", hour(t)::INTEGER AS hour, day(t)::INTEGER AS day,
       month(t)::INTEGER AS month, year(t)::INTEGER AS year, dayofweek(t)::INTEGER AS day_of_week,
       coalesce(isodow(t) >= 6, false) AS is_weekend,
       rpad(monthname(t), 9, ' ') AS month_name, rpad(dayname(t), 9, ' ') AS day_name
FROM (SELECT api_call_timestamp AS t FROM raw_weather GROUP BY t)
