-- uses: unambiguous_cities
SELECT city_id, city_name, radians(latitude) AS phi, radians(longitude) AS theta
FROM unambiguous_cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
