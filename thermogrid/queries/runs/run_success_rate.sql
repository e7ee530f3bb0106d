-- uses: attempts
SELECT deployment_id, date_trunc('month', run_date)::DATE AS month_start, count(DISTINCT run_date) AS run_dates,
       count(*) AS attempts, count(*) FILTER (is_latest AND status = 'SUCCESS') AS successful_dates,
       count(*) FILTER (is_latest AND status = 'SUCCESS' AND first_status <> 'SUCCESS') AS recovered_dates,
       successful_dates / run_dates AS success_rate, avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms
FROM (SELECT *, first(status) OVER (PARTITION BY deployment_id, run_date ORDER BY run_ts) AS first_status FROM attempts)
GROUP BY deployment_id, month_start
