-- uses: joined_rows, temperature_bands
SELECT city, date, region_id, temp_mean_f, avg_demand_mwh, round(temp_max_f - temp_min_f, 2) AS temp_range_f,
       temp_mean_f >= 80 AS is_hot_day, temp_mean_f <= 32 AS is_cold_day,
       (SELECT arg_max(band, from_f) FROM temperature_bands WHERE temp_mean_f >= from_f) AS temp_band,
       CASE WHEN is_hot_day THEN 'Hot (≥80°F)' WHEN is_cold_day THEN 'Cold (≤32°F)' ELSE 'Moderate' END AS extreme_label,
       ['Winter', 'Spring', 'Summer', 'Fall'][month(date) % 12 // 3 + 1] AS season,
       strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day
FROM joined_rows
