-- uses: city_days
SELECT city, month(date)::INTEGER AS month_no, count(*) AS days, avg(avg_demand_mwh) AS mean_mwh,
       median(avg_demand_mwh) AS median_mwh, stddev_samp(avg_demand_mwh) AS stddev_mwh, avg(temp_mean_f) AS avg_temp_f,
       mean_mwh / min(city_mwh) AS demand_index
FROM (SELECT *, avg(avg_demand_mwh) OVER (PARTITION BY city) AS city_mwh FROM city_days)
GROUP BY city, month_no
