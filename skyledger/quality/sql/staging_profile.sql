-- uses: stg_weather
WITH measures AS (
    SELECT COLUMNS(['temperature', 'feels_like', 'humidity', 'pressure', 'wind_speed', 'precipitation',
                    'cloud_cover', 'uv_index', 'visibility', 'latitude', 'longitude'])::DOUBLE
    FROM stg_weather
), profiles AS (
    SELECT {null_rows: count(*) - count(COLUMNS(*)), filled_rows: count(COLUMNS(*)),
            distinct_values: count(DISTINCT COLUMNS(*)), min_value: min(COLUMNS(*)), max_value: max(COLUMNS(*)),
            mean_value: avg(COLUMNS(*)), stddev_value: stddev_pop(COLUMNS(*))}
    FROM measures
)
SELECT name AS column_name, unnest(value) FROM (UNPIVOT profiles ON COLUMNS(*))
