-- uses: stg_weather
SELECT city_name, city_id, count(*) AS compared, count(*) FILTER (km > 25) AS far_readings, max(km) AS max_distance_km
FROM (SELECT city_name, city_id,
             2 * 6371 * asin(sqrt(least(1, sin(radians(r.latitude - c.latitude) / 2) ^ 2 + cos(radians(r.latitude))
                 * cos(radians(c.latitude)) * sin(radians(r.longitude - c.longitude) / 2) ^ 2))) AS km
      FROM (SELECT * FROM stg_weather WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS r
      JOIN (SELECT DISTINCT * FROM cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS c USING (city_name))
GROUP BY ALL HAVING max(km) > 25
