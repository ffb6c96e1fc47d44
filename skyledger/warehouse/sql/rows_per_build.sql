WITH marked AS (
    SELECT *, coalesce(ingestion_timestamp < TIMESTAMP '2024-03-11', true) AS early FROM raw_weather
), model_rows AS (
    SELECT 'stg_weather' AS model, early FROM marked
    UNION ALL
    SELECT 'dim_cities', early
    FROM cities JOIN (SELECT city_name, bool_or(early) AS early FROM marked GROUP BY 1) USING (city_name)
    UNION ALL
    SELECT 'dim_time', bool_or(early) FROM marked GROUP BY api_call_timestamp
    UNION ALL
    SELECT 'fact_weather', early FROM marked JOIN cities USING (city_name) WHERE api_call_timestamp IS NOT NULL
)
SELECT model, kind, count(*) FILTER (early) AS rows_first_build,
       count(early) FILTER (early OR kind = 'view') AS rows_after_append, count(early) AS rows_after_rebuild
FROM (VALUES ('stg_weather', 'view'), ('dim_cities', 'table'), ('dim_time', 'table'), ('fact_weather', 'table'))
     AS models(model, kind)
LEFT JOIN model_rows USING (model)
GROUP BY model, kind
