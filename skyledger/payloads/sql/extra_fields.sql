-- uses: raw_objects
WITH texts AS (
    SELECT id, api_call_timestamp, doc ->> '$.current.wind_degree' AS degree,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN doc ->> ['$.current.air_quality.pm2_5', '$.location.utc_offset']] AS decimals,
           [(d ->> '$') FOR d IN json_extract(doc, '$.current.weather_descriptions[*]')
            IF json_type(d) = 'VARCHAR'] AS strings,
           coalesce(json_array_length(doc, '$.alerts'), 0)::INTEGER AS alert_count
    FROM raw_objects
)
SELECT id, CASE WHEN regexp_full_match(degree, ' *[+-]?\d+ *') THEN try_cast(degree AS INTEGER) END AS wind_degree,
       decimals[1] AS pm2_5, decimals[2] AS utc_offset,
       CASE WHEN abs(utc_offset) <= 14
            THEN api_call_timestamp + to_minutes(round(utc_offset * 60)::BIGINT) END AS local_call_time,
       CASE WHEN len(strings) > 0 THEN array_to_string(strings, '|') END AS descriptions, alert_count
FROM texts
