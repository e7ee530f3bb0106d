-- uses: city_days
SELECT city, date, temp_mean_f, avg_demand_mwh, temp_range_f FROM city_days
