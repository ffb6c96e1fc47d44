-- uses: newest_city_list
WITH changed AS (
    SELECT city_name FROM (SELECT * FROM cities EXCEPT ALL SELECT * FROM newest_city_list)
    UNION
    SELECT city_name FROM (SELECT * FROM newest_city_list EXCEPT ALL SELECT * FROM cities)
), counted AS (
    SELECT city_name,
           (SELECT count(*) FROM cities WHERE city_name = c.city_name) AS rows_before,
           (SELECT count(*) FROM newest_city_list WHERE city_name = c.city_name) AS rows_after,
           (SELECT count(api_call_timestamp) FROM raw_weather WHERE city_name = c.city_name) AS readings
    FROM changed AS c WHERE city_name IS NOT NULL
)
SELECT city_name,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
       rows_before, rows_after, rows_before * readings AS facts_before, rows_after * readings AS facts_after
FROM counted
