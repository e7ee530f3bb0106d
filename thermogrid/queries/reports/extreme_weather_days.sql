-- uses: city_days
SELECT city, date, temp_mean_f, temp_range_f, precipitation_mm, windspeed_max_kmh, avg_demand_mwh
FROM city_days
WHERE kind <> 'moderate'
