-- uses: series_readings, site_pairs
WITH hourly AS (
    SELECT city_id, call_hour, avg(temperature) AS temperature
    FROM series_readings JOIN sites USING (city_name) WHERE temperature IS NOT NULL GROUP BY ALL
)
SELECT own.city_id, own.call_hour, own.temperature, count(*) AS neighbours,
       median(other.temperature) AS neighbour_median, abs(own.temperature - median(other.temperature)) > 8 AS suspect
FROM hourly AS own
JOIN site_pairs ON site_pairs.city_id = own.city_id
JOIN hourly AS other ON other.city_id = other_id AND other.call_hour = own.call_hour
GROUP BY 1, 2, 3 HAVING count(*) >= 2
