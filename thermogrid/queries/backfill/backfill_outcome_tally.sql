-- uses: backfill_daily_job
SELECT status, count(*) AS dates, min(date) AS first_date, max(date) AS last_date FROM backfill_daily_job GROUP BY status
