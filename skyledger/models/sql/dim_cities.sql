SELECT * FROM cities WHERE city_name IN (SELECT city_name FROM raw_weather)
