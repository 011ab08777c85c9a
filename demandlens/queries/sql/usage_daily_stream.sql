-- uses: usage_log_job
SELECT CAST(ts AS DATE) AS event_day, title, section_name,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'copy') AS copy_count
FROM usage_log_job
GROUP BY ALL
