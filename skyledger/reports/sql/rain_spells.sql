-- uses: series_readings
WITH firsts AS (
    SELECT city_name, t, arg_min(precipitation, id) AS mm FROM series_readings WHERE precipitation >= 0 GROUP BY ALL
), marked AS (
    SELECT *, coalesce(lag(mm) OVER w > 0 AND t < lag(t) OVER w + INTERVAL 2 HOUR, false) AS goes_on
    FROM firsts WINDOW w AS (PARTITION BY city_name ORDER BY t)
)
SELECT city_name, min(t) AS first_call, max(t) AS last_call, count(*) AS readings, max(mm) AS peak_precipitation
FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY city_name ORDER BY t) AS spell
      FROM marked WHERE mm > 0)
GROUP BY city_name, spell
