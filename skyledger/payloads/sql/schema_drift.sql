-- uses: raw_objects
WITH RECURSIVE members AS (
    SELECT id, api_call_timestamp, NULL::VARCHAR AS path, doc AS value FROM raw_objects WHERE doc IS NOT NULL
    UNION ALL
    SELECT m.id, api_call_timestamp, concat_ws('.', m.path, e.key), e.value
    FROM (SELECT * FROM members WHERE json_type(value) = 'OBJECT') AS m, json_each(m.value) AS e
)
SELECT path, CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                  WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                  ELSE lower(coalesce(json_type(value), 'NULL')) END AS json_type,
       count(DISTINCT id) AS payloads, count(DISTINCT id) / (SELECT count(doc) FROM raw_objects) AS share,
       min(api_call_timestamp) AS first_seen, max(api_call_timestamp) AS last_seen
FROM members WHERE path IS NOT NULL GROUP BY 1, 2
