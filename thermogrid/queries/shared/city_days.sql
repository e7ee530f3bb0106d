-- uses: newest_weather, newest_energy
SELECT city, day AS date, region_id, temp_mean_f, avg_demand_mwh, precipitation_mm, windspeed_max_kmh,
       max_demand_mwh, min_demand_mwh, hours_collected,
       round(temp_max_f - temp_min_f, 2) AS temp_range_f,
       CASE WHEN temp_mean_f >= 80 THEN 'hot' WHEN temp_mean_f <= 32 THEN 'cold' ELSE 'moderate' END AS kind,
       ['Winter', 'Spring', 'Summer', 'Fall'][month(day) % 12 // 3 + 1] AS season
FROM newest_weather JOIN newest_energy USING (city, day)
WHERE temp_mean_f BETWEEN -60 AND 140 AND avg_demand_mwh > 0 AND avg_demand_mwh <= 500000
