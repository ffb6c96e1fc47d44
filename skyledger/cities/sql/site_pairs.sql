-- uses: sites
-- Both directions of every two sites at most 50 km apart.
SELECT a.city_id, b.city_id AS other_id
FROM sites AS a JOIN sites AS b ON b.phi BETWEEN a.phi - 0.01 AND a.phi + 0.01 AND a.city_id <> b.city_id
WHERE sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ^ 2 <= sin(25 / 6371) ^ 2
