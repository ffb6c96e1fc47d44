-- uses: raw_objects
WITH texts AS (
    SELECT id, city_name, api_call_timestamp, ingestion_timestamp,
           doc ->> '$.current.temperature' AS double_temperature,
           doc ->> '$.current.feelslike' AS double_feels_like,
           doc ->> '$.current.humidity' AS int_humidity,
           doc ->> '$.current.pressure' AS int_pressure,
           doc ->> '$.current.wind_speed' AS double_wind_speed,
           doc ->> '$.current.wind_dir' AS wind_direction,
           doc ->> '$.current.precip' AS double_precipitation,
           doc ->> '$.current.cloudcover' AS int_cloud_cover,
           doc ->> '$.current.uv_index' AS int_uv_index,
           doc ->> '$.current.visibility' AS int_visibility,
           doc ->> '$.current.weather_descriptions[0]' AS weather_description,
           doc ->> '$.location.country' AS country,
           doc ->> '$.location.region' AS region,
           doc ->> '$.location.lat' AS double_latitude,
           doc ->> '$.location.lon' AS double_longitude
    FROM raw_objects
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('^int_(.*)'), ' *[+-]?\d+ *')
                THEN try_cast(COLUMNS('^int_(.*)') AS INTEGER) END AS '\1',
           CASE WHEN regexp_full_match(COLUMNS('^double_(.*)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(COLUMNS('^double_(.*)') AS DOUBLE))
                THEN try_cast(COLUMNS('^double_(.*)') AS DOUBLE) END AS '\1'
    FROM texts
)
SELECT id, city_name, api_call_timestamp, ingestion_timestamp, temperature, feels_like, humidity, pressure,
       wind_speed, wind_direction, precipitation, cloud_cover, uv_index, visibility, weather_description,
       country, region, latitude, longitude
FROM typed
