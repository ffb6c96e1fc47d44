-- uses: edition_records
WITH sound AS (
    SELECT edition, lag(edition) OVER (ORDER BY edition) AS previous
    FROM edition_records GROUP BY edition HAVING NOT bool_or(malformed)
), listed AS (
    SELECT city_id, city_name, country, latitude, longitude, list(edition) AS editions
    FROM edition_records SEMI JOIN sound USING (edition) GROUP BY ALL
)
SELECT listed.* EXCLUDE (editions), came.edition AS listed_in,
       (SELECT min(edition) FROM sound WHERE edition > came.edition AND NOT list_contains(editions, edition))
           AS replaced_in
FROM listed JOIN sound AS came
  ON list_contains(editions, came.edition) AND NOT coalesce(list_contains(editions, came.previous), false)
