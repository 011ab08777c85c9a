-- uses: usage_log_job
WITH marked AS (
    SELECT *, ts <= lag(ts) OVER (PARTITION BY title ORDER BY ts) + INTERVAL 30 MINUTES AS continues
    FROM usage_log_job WHERE title IS NOT NULL
), dated AS (
    SELECT *, max(if(continues, NULL, ts)) OVER (PARTITION BY title ORDER BY ts) AS session_start
    FROM marked
)
SELECT title, session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'copy') AS copy_count
FROM dated
GROUP BY ALL
