-- uses: weather_wide
SELECT (3 - grouping(country) - grouping(month) - grouping(is_weekend))::INTEGER AS detail_level,
       country, year, month, is_weekend, count(*) AS readings, count(DISTINCT city_id) AS city_count,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM (SELECT *, year("timestamp")::INTEGER AS year, month("timestamp")::INTEGER AS month FROM weather_wide)
GROUP BY ROLLUP (country, (year, month), is_weekend) HAVING count(*) > 0
