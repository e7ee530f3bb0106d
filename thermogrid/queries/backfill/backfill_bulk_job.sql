-- uses: history_days, weather_payload_flatten, energy_landing_job
WITH ranges AS (
    SELECT city, max(fetch_id) AS fetch_id
    FROM usable_weather JOIN city_list USING (city)
    WHERE start_date < end_date
    GROUP BY city
), weather AS (
    SELECT 'weather' AS dataset, city, date, temp_mean_f
    FROM ranges JOIN weather_payload_flatten USING (city, fetch_id)
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY entry_no) = 1
)
SELECT *
FROM (
    FROM weather
    UNION ALL BY NAME
    SELECT 'energy' AS dataset, city, date, region_id, avg_demand_mwh, hours_collected FROM energy_landing_job
)
WHERE date IN (FROM history_days EXCEPT SELECT folder_date FROM raw_weather)
  AND (SELECT count(*) FROM ranges) = (SELECT count(*) FROM city_list)
