-- uses: city_days_in_millionths
SELECT city, round(sum(temp_millionths) / (count(*) * 1e5)) / 10 AS avg_temp_f,
       round(sum(demand_millionths) / (count(*) * 1e6)) AS avg_demand_mwh,
       round(max(demand_millionths) / 1e6) AS peak_demand_mwh, round(min(temp_millionths) / 1e5) / 10 AS coldest_day_f
FROM city_days_in_millionths
GROUP BY city
