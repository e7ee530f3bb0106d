-- uses: archive_objects
-- Leaves out `processed_at`, the time of the run.
WITH filed AS (SELECT * FROM archive_objects WHERE date_text = folder_date::VARCHAR)
SELECT city, folder_date AS date, w.temp_max_f, w.temp_min_f, w.temp_mean_f, w.precipitation_mm, w.windspeed_max_kmh,
       e.region_id, e.avg_demand_mwh, e.max_demand_mwh, e.min_demand_mwh, e.hours_collected,
       round(w.temp_max_f - w.temp_min_f, 2) AS temp_range_f,
       w.temp_mean_f >= 80 AS is_hot_day, w.temp_mean_f <= 32 AS is_cold_day,
       strftime(folder_date, '%Y') AS year, strftime(folder_date, '%m') AS month, strftime(folder_date, '%d') AS day
FROM filed w JOIN filed e USING (city, folder_date)
WHERE w.dataset = 'weather' AND w.temp_mean_f IS NOT NULL AND e.dataset = 'energy' AND e.avg_demand_mwh IS NOT NULL
WINDOW whole_day AS (PARTITION BY folder_date)
QUALIFY count(*) OVER whole_day = count(DISTINCT city) OVER whole_day
    AND bool_and(w.temp_mean_f BETWEEN -60 AND 140 AND e.avg_demand_mwh > 0 AND e.avg_demand_mwh <= 500000) OVER whole_day
