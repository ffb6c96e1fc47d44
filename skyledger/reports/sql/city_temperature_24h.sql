-- uses: weather_wide
SELECT *, rank() OVER (ORDER BY avg_temp_24h DESC NULLS FIRST) AS position
FROM (SELECT city_name, round(favg(temperature)::DECIMAL(38, 10), 2)::DOUBLE AS avg_temp_24h,
             max(temperature) AS max_temp, min(temperature) AS min_temp, count(*) AS readings
      FROM weather_wide WHERE "timestamp" >= TIMESTAMP '2024-03-11' GROUP BY city_name)
