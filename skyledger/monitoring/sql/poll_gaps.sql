-- uses: due_hours
SELECT city_name, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, count(*) AS missed_hours
FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY city_name ORDER BY hour)) AS gap
      FROM due_hours WHERE NOT answered)
GROUP BY city_name, gap
