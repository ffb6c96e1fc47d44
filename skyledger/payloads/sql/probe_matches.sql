-- uses: raw_objects
SELECT probe, id, city_name, api_call_timestamp
FROM (SELECT *, unnest([1, 2, 3, 4]) AS probe, unnest([
          list_contains(json_extract(doc, '$.current.weather_descriptions[*]')::VARCHAR[], '"Thunder"'),
          try_cast((doc -> '$.current.cloudcover')::VARCHAR || '' AS DOUBLE) = 100
              AND (doc ->> '$.current.wind_dir') = 'W',
          json_type(doc, '$.current.temperature') = 'NULL',
          list_contains([try_cast(l::VARCHAR || '' AS DOUBLE) FOR l IN json_extract(doc, '$.alerts[*].level')], 4)
      ]) AS found FROM raw_objects)
WHERE found
