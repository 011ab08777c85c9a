-- uses: late_month_reload
SELECT * FROM late_month_reload
