-- uses: usage_log_job
SELECT CAST(ts AS DATE) AS event_day,
       count(*) FILTER (ts < TIMESTAMP '2024-09-03') AS logged_before,
       count(*) - logged_before AS added
FROM usage_log_job
GROUP BY event_day
