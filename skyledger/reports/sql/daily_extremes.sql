-- uses: city_readings
SELECT call_date, ranking,
       (row_number() OVER (PARTITION BY call_date, ranking
                           ORDER BY if(ranking = 'warmest', -extreme, extreme), city_id))::INTEGER AS position,
       city_id, extreme AS temperature
FROM (SELECT call_date, city_id, unnest(['warmest', 'coldest']) AS ranking,
             unnest([max(temperature), min(temperature)]) AS extreme
      FROM city_readings WHERE city_id IS NOT NULL AND temperature BETWEEN -90 AND 60 GROUP BY call_date, city_id)
QUALIFY position <= 5
