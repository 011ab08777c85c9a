-- uses: usage_log_job
SELECT * FROM usage_log_job
