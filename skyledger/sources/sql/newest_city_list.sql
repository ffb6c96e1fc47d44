-- uses: edition_records
WITH newest AS (
    SELECT max(edition) AS edition
    FROM (SELECT edition FROM edition_records GROUP BY edition HAVING NOT bool_or(malformed))
)
SELECT city_id, city_name, country, latitude, longitude FROM edition_records JOIN newest USING (edition)
UNION ALL
SELECT * FROM cities WHERE (SELECT edition FROM newest) IS NULL
