-- uses: judged_responses
SELECT *, (calls - accepted) / calls AS failure_rate,
       (sum(calls) OVER (PARTITION BY date_trunc('month', call_hour) ORDER BY call_hour))::BIGINT AS calls_month_to_date
FROM (SELECT date_trunc('hour', called_at) AS call_hour, count(*) AS calls, count(*) - count(reason) AS accepted,
             count(*) FILTER (reason = 'transport') AS transport_failures,
             count(*) FILTER (reason = 'http') AS http_failures,
             count(*) FILTER (reason = 'unparsable') AS unparsable,
             count(*) FILTER (reason = 'api_error') AS api_errors
      FROM judged_responses GROUP BY 1)
