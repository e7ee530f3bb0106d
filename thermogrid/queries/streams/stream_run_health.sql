-- uses: attempts
SELECT run_date, count(DISTINCT deployment_id) AS deployments,
       count(*) FILTER (is_latest AND status = 'SUCCESS') AS success_runs,
       count(*) FILTER (is_latest AND status = 'PARTIAL') AS partial_runs,
       count(*) FILTER (is_latest AND status = 'FAILED') AS failed_runs,
       count(*) AS attempts, count(*) FILTER (status <> 'SUCCESS') AS alerts
FROM attempts
GROUP BY run_date
