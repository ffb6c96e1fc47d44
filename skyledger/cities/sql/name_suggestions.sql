-- levenshtein() counts bytes here, so the characters of each pair are first renamed to single bytes.
WITH unknown AS (
    SELECT DISTINCT city_name, lower(trim(city_name, ' ')) AS probe
    FROM raw_weather ANTI JOIN cities USING (city_name) WHERE city_name IS NOT NULL
), known AS (
    SELECT DISTINCT city_name AS name, lower(trim(city_name, ' ')) AS target FROM cities
), alphabets AS (
    SELECT *, array_to_string(list_distinct(string_split(probe || target, '')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM unknown JOIN known ON length(target) BETWEEN length(probe) - 2 AND length(probe) + 2
    WHERE levenshtein(probe, target) <= 8
), distances AS (
    SELECT city_name, name,
           levenshtein(translate(probe, alphabet, bytes), translate(target, alphabet, bytes))::INTEGER AS edits
    FROM alphabets
)
SELECT city_name, count(name) AS candidates, first(name ORDER BY edits, name) AS suggestion, min(edits) AS distance
FROM unknown LEFT JOIN (SELECT * FROM distances WHERE edits <= 2) USING (city_name)
GROUP BY city_name
