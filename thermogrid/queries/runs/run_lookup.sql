-- uses: run_log_upsert
SELECT * FROM run_log_upsert WHERE run_date = DATE '2025-09-15'
