-- uses: joined_rows
WITH days AS (
    SELECT unnest(generate_series(min(folder_date), max(folder_date), INTERVAL 1 DAY))::DATE AS folder_date
    FROM (SELECT folder_date FROM raw_weather UNION SELECT folder_date FROM raw_energy)
), counted AS (
    SELECT folder_date,
           (SELECT count(*) FROM raw_weather r WHERE r.folder_date = d.folder_date) AS weather_raw,
           (SELECT count(*) FROM raw_energy r WHERE r.folder_date = d.folder_date) AS energy_raw,
           (SELECT count(temp_mean_f) FROM raw_weather r WHERE r.folder_date = d.folder_date) AS weather_clean,
           (SELECT count(avg_demand_mwh) FROM raw_energy r WHERE r.folder_date = d.folder_date) AS energy_clean,
           (SELECT count(*) FROM joined_rows
            WHERE date = d.folder_date AND weather_folder = date AND energy_folder = date) AS joined_rows
    FROM days d
)
SELECT *, CASE WHEN weather_raw + energy_raw = 0 THEN 'both' WHEN weather_raw = 0 THEN 'weather'
               WHEN energy_raw = 0 THEN 'energy' END AS empty_source
FROM counted
