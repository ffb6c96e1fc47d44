-- uses: judged_responses
SELECT arrival_seq, city_name, doc ->> '$.location.name' AS location_name,
       CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(t AS DOUBLE))
            THEN try_cast(t AS DOUBLE) END AS temperature,
       CASE WHEN regexp_full_match(h, ' *[+-]?\d+ *') THEN try_cast(h AS INTEGER) END AS humidity,
       CASE WHEN json_array_length(doc, '$.current.weather_descriptions') > 0
            THEN doc ->> '$.current.weather_descriptions[0]' ELSE 'N/A' END AS description
FROM (SELECT *, doc ->> '$.current.temperature' AS t, doc ->> '$.current.humidity' AS h
      FROM judged_responses WHERE reason IS NULL)
