-- uses: stg_weather
SELECT *, readings / sum(readings) OVER (PARTITION BY country) AS share
FROM (SELECT country, lower(trim(weather_description, ' ')) AS description, count(*) AS readings
      FROM stg_weather WHERE description <> '' GROUP BY 1, 2)
