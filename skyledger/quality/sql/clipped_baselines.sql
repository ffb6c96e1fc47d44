-- uses: stg_weather
WITH RECURSIVE passes AS (
    SELECT city_name, count(*) AS total, 0 AS pass, list(temperature) AS kept
    FROM stg_weather WHERE city_name IS NOT NULL AND temperature IS NOT NULL GROUP BY city_name
    UNION ALL
    SELECT city_name, total, pass + 1, inside
    FROM (SELECT *, [t FOR t IN kept IF abs(t - mean) <= reach] AS inside
          FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 0.000001 AS reach FROM passes))
    WHERE len(inside) < len(kept)
)
SELECT city_name, len(passes.kept) AS kept, total - len(passes.kept) AS dropped, pass AS rounds,
       list_avg(passes.kept) AS avg_temp, list_stddev_pop(passes.kept) AS stddev_temp,
       list_min(passes.kept) AS min_temp, list_max(passes.kept) AS max_temp
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY city_name)
