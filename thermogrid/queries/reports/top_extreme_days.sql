-- uses: city_days
SELECT city, date, temp_mean_f, temp_range_f, avg_demand_mwh,
       CASE kind WHEN 'hot' THEN 'Hot (≥80°F)' ELSE 'Cold (≤32°F)' END AS temp_category
FROM city_days
WHERE kind <> 'moderate'
ORDER BY avg_demand_mwh DESC, city, date
LIMIT 100
