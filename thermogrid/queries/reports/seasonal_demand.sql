-- uses: city_days_in_millionths
SELECT city, season, round(sum(demand_millionths) / (count(*) * 1e6)) AS avg_demand_mwh,
       round(sum(temp_millionths) / (count(*) * 1e5)) / 10 AS avg_temp_f
FROM city_days_in_millionths
GROUP BY city, season
