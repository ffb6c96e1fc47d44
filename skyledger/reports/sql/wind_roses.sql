-- uses: city_readings
SELECT *, readings / sum(readings) OVER (PARTITION BY city_id) AS share
FROM (SELECT city_id, upper(trim(wind_direction, ' ')) AS direction,
             least(floor(wind_speed / 10) * 10, 50)::INTEGER AS speed_from, count(*) AS readings
      FROM city_readings
      WHERE city_id IS NOT NULL AND wind_speed >= 0
        AND direction IN ('N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE',
                          'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW')
      GROUP BY 1, 2, 3)
