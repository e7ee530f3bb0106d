WITH outcomes AS (
    SELECT DISTINCT *, CASE WHEN error <> '' THEN error WHEN records > 0 THEN NULL ELSE 'no records' END AS problem
    FROM source_outcomes
)
SELECT deployment_id, run_date, run_ts,
       CASE WHEN w.source IS NULL THEN 'no records' ELSE w.problem END AS weather_problem,
       CASE WHEN e.source IS NULL THEN 'no records' ELSE e.problem END AS energy_problem,
       CASE WHEN weather_problem IS NULL AND energy_problem IS NULL THEN 'SUCCESS'
            WHEN weather_problem IS NULL OR energy_problem IS NULL THEN 'PARTIAL'
            ELSE 'FAILED' END AS status,
       coalesce(w.records, 0) AS weather_records, coalesce(e.records, 0) AS energy_records,
       weather_records + energy_records AS total_records,
       coalesce(w.duration_ms, 0) + coalesce(e.duration_ms, 0) AS duration_ms,
       concat_ws('; ', weather_problem, energy_problem) AS error,
       run_ts = max(run_ts) OVER (PARTITION BY deployment_id, run_date) AS is_latest
FROM (SELECT DISTINCT deployment_id, run_date, run_ts FROM outcomes)
LEFT JOIN (SELECT * FROM outcomes WHERE source = 'weather') w USING (deployment_id, run_date, run_ts)
LEFT JOIN (SELECT * FROM outcomes WHERE source = 'energy') e USING (deployment_id, run_date, run_ts)
