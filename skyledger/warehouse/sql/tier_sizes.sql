-- uses: inserted_documents
SELECT CASE WHEN api_call_timestamp < '2024-03-05' THEN 'archive' ELSE 'live' END AS tier,
       api_call_timestamp::DATE AS call_date, count(*) AS row_count, count(*) FILTER (added) AS rows_added,
       coalesce(sum(strlen(api_response)), 0)::BIGINT AS payload_bytes
FROM (SELECT api_call_timestamp, api_response, false AS added FROM raw_weather
      UNION ALL
      SELECT api_call_timestamp, api_response, true FROM inserted_documents)
GROUP BY ALL
