-- uses: quality_suite, series_readings, unambiguous_cities
-- Screened rows cannot fail a check, so the first run is always released.
WITH screened AS (
    SELECT * FROM series_readings WHERE temperature IS NOT NULL AND humidity IS NOT NULL
), sizes(mart, screened_rows, all_rows) AS (
    SELECT 'dim_cities', (SELECT count(*) FROM unambiguous_cities SEMI JOIN screened USING (city_name)),
           (SELECT count(*) FROM dim_cities)
    UNION ALL
    SELECT 'dim_time', (SELECT count(DISTINCT t) FROM screened), (SELECT count(*) FROM dim_time)
    UNION ALL
    SELECT 'fact_weather', (SELECT count(*) FROM screened JOIN unambiguous_cities USING (city_name)),
           (SELECT count(*) FROM fact_weather)
)
SELECT 1 AS run_no, mart, screened_rows AS candidate_rows, 0 AS failed_checks, true AS published,
       screened_rows AS visible_rows
FROM sizes
UNION ALL
SELECT 2, mart, all_rows, failed, failed = 0, if(failed = 0, all_rows, screened_rows)
FROM (SELECT *, (SELECT count(*) FROM quality_suite WHERE NOT passed)::INTEGER AS failed FROM sizes)
