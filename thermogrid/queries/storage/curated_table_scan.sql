-- uses: city_days
SELECT city, date, region_id, temp_mean_f, avg_demand_mwh, kind = 'hot' AS is_hot_day, kind = 'cold' AS is_cold_day,
       strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day
FROM city_days
WHERE date BETWEEN DATE '2024-12-15' AND DATE '2025-01-15'
