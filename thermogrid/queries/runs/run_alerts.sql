-- uses: attempts
-- Leaves out the wording of `subject` and `message`.
SELECT deployment_id, run_date, run_ts, CASE status WHEN 'FAILED' THEN 'FAILURE' ELSE 'WARNING' END AS severity,
       status = 'FAILED' AS retry,
       CASE WHEN energy_problem IS NULL THEN 'weather' WHEN weather_problem IS NULL THEN 'energy' ELSE 'both' END AS failed_source
FROM attempts
WHERE status <> 'SUCCESS'
