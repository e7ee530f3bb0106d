-- uses: history_days, energy_landing_job
SELECT date, CASE WHEN count(city) > 0 THEN 'success' ELSE 'failed' END AS status,
       count(DISTINCT region_id) AS regions_landed,
       (SELECT count(DISTINCT region_id) FROM region_map) - count(DISTINCT region_id) AS regions_skipped,
       count(city) AS records
FROM history_days LEFT JOIN energy_landing_job USING (date)
WHERE date NOT IN (SELECT folder_date FROM raw_energy)
GROUP BY date
