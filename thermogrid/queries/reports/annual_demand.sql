-- uses: city_days_in_millionths
SELECT city, strftime(date, '%Y') AS year, round(sum(demand_millionths) / (count(*) * 1e6)) AS avg_annual_demand_mwh,
       count(*) AS days_with_data
FROM city_days_in_millionths
GROUP BY ALL
