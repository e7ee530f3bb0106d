-- uses: hourly_readings
SELECT region_id, CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, hour AS hour_of_day,
       count(*) AS readings, avg(demand) AS mean_mwh, max(demand) AS max_mwh, mean_mwh / nullif(min(overall), 0) AS load_index
FROM (SELECT *, avg(round(demand * 1e6)) OVER (PARTITION BY region_id) / 1e6 AS overall FROM hourly_readings)
WHERE demand IS NOT NULL
GROUP BY region_id, day_type, hour
