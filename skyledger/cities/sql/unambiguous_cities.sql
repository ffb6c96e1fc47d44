SELECT * FROM cities
QUALIFY count(city_id) OVER (PARTITION BY city_id) = 1 AND count(city_name) OVER (PARTITION BY city_name) = 1
