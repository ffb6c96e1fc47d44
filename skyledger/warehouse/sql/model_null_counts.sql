-- uses: stg_weather, dim_cities, dim_time, fact_weather
WITH counts AS (
    SELECT 'stg_weather' AS model, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM stg_weather) ON COLUMNS(*))
    UNION ALL SELECT 'dim_cities', * FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM dim_cities) ON COLUMNS(*))
    UNION ALL SELECT 'dim_time', * FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM dim_time) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_weather', * FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM fact_weather) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_weather', * FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM raw_weather) ON COLUMNS(*))
    UNION ALL SELECT 'cities', * FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM cities) ON COLUMNS(*))
)
SELECT model, name AS column_name, value[1] AS model_rows, value[1] - value[2] AS null_rows FROM counts
