-- Every record of the city list's editions, and whether its line is malformed.
WITH split AS (
    SELECT edition, regexp_extract(line_text || ',', '^' || repeat('("(?:[^"]|"")*"|(?:[^",][^,]*)?),', 5) || '$',
                                   ['f_id', 'f_name', 'f_country', 'f_lat', 'f_lon']) AS fields,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|([^",][^,]*)?),){5}') AS has_five
    FROM city_csv_lines
    WHERE line_text NOT IN ('', 'city_id,city_name,country,latitude,longitude')
), unquoted AS (
    SELECT edition, has_five,
           nullif(CASE WHEN starts_with(COLUMNS('^f_.*'), '"') THEN replace(COLUMNS('^f_.*')[2:-2], '""', '"')
                       ELSE COLUMNS('^f_.*') END, '') AS '\0'
    FROM (SELECT edition, has_five, unnest(fields) FROM split)
)
SELECT edition, try_cast(f_id AS BIGINT) AS city_id, f_name AS city_name, f_country AS country,
       try_cast(f_lat AS DOUBLE) AS latitude, try_cast(f_lon AS DOUBLE) AS longitude,
       NOT has_five
       OR coalesce(NOT regexp_full_match(f_id, '[+-]?\d+'), false) OR (f_id IS NOT NULL AND city_id IS NULL)
       OR len([c FOR c IN [f_lat, f_lon] IF NOT (regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                                 AND isfinite(try_cast(c AS DOUBLE)))]) > 0 AS malformed
FROM unquoted
