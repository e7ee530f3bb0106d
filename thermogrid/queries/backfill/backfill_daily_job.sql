-- uses: history_days, weather_landing_job, energy_landing_job
-- Leaves out the wording of `error`.
WITH pending AS (
    SELECT date, (SELECT count(*) FROM one_day_answers a WHERE a.date = d.date) = (SELECT count(*) FROM city_list) AS ok
    FROM history_days d
    WHERE date NOT IN (SELECT folder_date FROM raw_weather)
)
SELECT date, CASE WHEN ok THEN 'success' ELSE 'failed' END AS status,
       (SELECT count(*) FROM weather_landing_job w WHERE w.date = p.date) AS weather_records,
       (SELECT count(*) FROM energy_landing_job e WHERE e.date = p.date AND ok) AS energy_records
FROM pending p
