-- uses: city_days, temperature_bands
SELECT city, date, temp_mean_f, avg_demand_mwh, band AS temp_category
FROM city_days ASOF JOIN temperature_bands ON temp_mean_f >= from_f
