-- uses: city_days
SELECT d.city, strftime(d.date, '%Y') AS year, count(*) AS matched_days,
       avg(d.avg_demand_mwh) AS demand_mwh, avg(p.avg_demand_mwh) AS prior_demand_mwh,
       avg(d.temp_mean_f) AS temp_f, avg(p.temp_mean_f) AS prior_temp_f, demand_mwh / prior_demand_mwh AS demand_ratio
FROM city_days d
JOIN city_days p ON p.city = d.city AND year(p.date) = year(d.date) - 1 AND strftime(p.date, '%m%d') = strftime(d.date, '%m%d')
GROUP BY d.city, year
