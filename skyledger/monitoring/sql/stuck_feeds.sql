-- uses: series_readings
SELECT first(id ORDER BY t, id) AS first_id, city_name, min(t) AS first_call, max(t) AS last_call,
       count(*) AS readings, temperature
FROM (SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY t, id) - row_number() OVER (
                    PARTITION BY city_name, temperature, humidity, pressure, wind_speed ORDER BY t, id) AS run
      FROM series_readings WHERE list_count([temperature, humidity, pressure, wind_speed]) = 4)
GROUP BY city_name, temperature, humidity, pressure, wind_speed, run
HAVING max(t) >= min(t) + INTERVAL 3 HOUR
