-- uses: attempts
SELECT deployment_id, run_date, run_ts, status, 200 AS status_code,
       to_json(struct_pack(
           date := run_date, status, weather_records, energy_records, duration_ms,
           errors := CASE WHEN status = 'SUCCESS' THEN [] ELSE [error] END
       ))::VARCHAR AS body
FROM attempts
WHERE status <> 'FAILED'
