-- uses: fact_weather, dim_cities, dim_time
SELECT weather_id, city_id, city_name, country, latitude, longitude, "timestamp", hour, day_name, is_weekend,
       temperature, humidity, pressure, wind_speed, precipitation, weather_description
FROM fact_weather JOIN dim_cities USING (city_id) JOIN dim_time USING (time_id)
