-- uses: judged_responses
-- A run of failures and the good answer that ends it have the same number of good answers before them.
SELECT first(arrival_seq ORDER BY called_at, arrival_seq) AS first_arrival_seq, city_name, min(called_at) AS started_at,
       max(called_at) FILTER (reason IS NOT NULL) AS last_failed_at, count(reason) AS failures,
       max(called_at) FILTER (reason IS NULL) AS recovered_at
FROM (SELECT *, count(*) FILTER (reason IS NULL) OVER (
                    PARTITION BY city_name ORDER BY called_at, arrival_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS good_before
      FROM judged_responses)
GROUP BY city_name, good_before HAVING count(reason) >= 3
