-- uses: attempts
SELECT deployment_id, run_date, run_ts, count(*) OVER (PARTITION BY deployment_id, run_date) AS attempts, error
FROM attempts
QUALIFY is_latest AND status = 'FAILED'
