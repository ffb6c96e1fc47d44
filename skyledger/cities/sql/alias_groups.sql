-- uses: raw_objects
WITH RECURSIVE links AS (
    SELECT DISTINCT city_name, place
    FROM (SELECT city_name, doc ->> ['$.location.name', '$.location.region', '$.location.country'] AS place
          FROM raw_objects)
    WHERE city_name IS NOT NULL AND list_count(place) = 3
), reached AS (
    SELECT DISTINCT city_name, city_name AS member FROM raw_weather WHERE city_name IS NOT NULL
    UNION
    SELECT reached.city_name, b.city_name
    FROM reached JOIN links AS a ON a.city_name = member JOIN links AS b USING (place)
)
SELECT city_name, min(member) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.city_name = reached.city_name) AS places
FROM reached GROUP BY city_name
