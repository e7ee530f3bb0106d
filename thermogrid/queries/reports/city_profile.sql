-- uses: city_days
SELECT city, avg(temp_mean_f) AS avg_temp, avg(avg_demand_mwh) AS avg_demand,
       max(avg_demand_mwh) AS peak_demand, min(temp_mean_f) AS coldest_day
FROM city_days
GROUP BY city
