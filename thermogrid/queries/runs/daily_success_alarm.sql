-- uses: attempts
SELECT deployment_id, timezone('UTC', run_ts)::DATE AS alarm_day, count(*) AS attempts,
       count(*) FILTER (status <> 'SUCCESS') AS unsuccessful, min(run_ts) FILTER (status <> 'SUCCESS') AS first_alarm_ts
FROM attempts
GROUP BY ALL
HAVING unsuccessful > 0
