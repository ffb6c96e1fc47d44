-- uses: series_readings
WITH points AS (
    SELECT city_name, hour(t) AS h, sin(hour(t) * pi() / 12) AS s, cos(hour(t) * pi() / 12) AS c, temperature AS y
    FROM series_readings WHERE temperature BETWEEN -90 AND 60
), waves AS (
    SELECT city_name, var_pop(s) * var_pop(c) - covar_pop(s, c) ^ 2 AS determinant,
           (covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(s, c)) / determinant AS sine,
           (covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(s, c)) / determinant AS cosine
    FROM points GROUP BY city_name HAVING count(DISTINCT h) >= 12
)
SELECT city_name, count(*) AS readings, avg(y - sine * s - cosine * c) AS base_temp,
       sqrt(sine ^ 2 + cosine ^ 2) AS amplitude, stddev_pop(y - sine * s - cosine * c) AS rmse
FROM points JOIN waves USING (city_name) GROUP BY city_name, sine, cosine
