-- uses: weather_landing_job, energy_landing_job
-- Leaves out `run_ts`, `duration_ms` and the wording of `error`.
WITH counted AS (
    SELECT run_date,
           (SELECT count(*) FROM weather_landing_job WHERE date = run_date) AS weather_records,
           (SELECT count(*) FROM energy_landing_job WHERE date = run_date) AS energy_records
    FROM (
        SELECT request_date AS run_date FROM demand_payloads
        UNION SELECT start_date FROM weather_payloads WHERE start_date = end_date
    )
)
SELECT run_date, ['FAILED', 'PARTIAL', 'SUCCESS'][1 + sign(weather_records) + sign(energy_records)] AS status,
       weather_records, energy_records, weather_records + energy_records AS total_records
FROM counted
