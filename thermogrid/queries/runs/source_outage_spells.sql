WITH days AS (
    SELECT deployment_id, max(run_date) AS last_date,
           unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
    FROM source_outcomes
    GROUP BY deployment_id
), delivered AS (
    SELECT deployment_id, source, run_date AS day FROM source_outcomes WHERE records > 0 AND coalesce(error, '') = ''
), lost AS (
    SELECT *, day - (row_number() OVER (PARTITION BY deployment_id, source ORDER BY day))::INTEGER AS spell
    FROM (SELECT *, unnest(['weather', 'energy']) AS source FROM days) ANTI JOIN delivered USING (deployment_id, source, day)
)
SELECT deployment_id, source, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS days,
       max(day) = max(last_date) AS ongoing
FROM lost
GROUP BY deployment_id, source, spell
