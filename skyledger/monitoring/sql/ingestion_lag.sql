SELECT source, ingestion_date, count(*) AS readings, count(*) FILTER (micros >= 7200000000) AS late_readings,
       list(micros ORDER BY micros)[(count(*) + 1) // 2] AS median_lag_us,
       list(micros ORDER BY micros)[count(*) - count(*) // 20] AS p95_lag_us, max(micros) AS max_lag_us
FROM (SELECT source, ingestion_timestamp::DATE AS ingestion_date,
             epoch_us(ingestion_timestamp) - epoch_us(api_call_timestamp) AS micros
      FROM raw_weather)
WHERE micros IS NOT NULL GROUP BY source, ingestion_date
