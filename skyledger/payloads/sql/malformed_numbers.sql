-- uses: raw_objects, stg_weather
WITH numbers AS (
    SELECT id, unnest([
        {name: 'temperature', path: '$.current.temperature', unusable: temperature IS NULL},
        ('feels_like', '$.current.feelslike', feels_like IS NULL),
        ('humidity', '$.current.humidity', humidity IS NULL),
        ('pressure', '$.current.pressure', pressure IS NULL),
        ('wind_speed', '$.current.wind_speed', wind_speed IS NULL),
        ('precipitation', '$.current.precip', precipitation IS NULL),
        ('cloud_cover', '$.current.cloudcover', cloud_cover IS NULL),
        ('uv_index', '$.current.uv_index', uv_index IS NULL),
        ('visibility', '$.current.visibility', visibility IS NULL),
        ('latitude', '$.location.lat', latitude IS NULL),
        ('longitude', '$.location.lon', longitude IS NULL)], recursive := true)
    FROM stg_weather
)
SELECT id, name AS column_name,
       CASE WHEN json_type(doc, path) NOT IN ('OBJECT', 'ARRAY') THEN doc ->> path END AS raw_text
FROM numbers JOIN raw_objects USING (id)
WHERE unusable AND json_type(doc, path) <> 'NULL'
