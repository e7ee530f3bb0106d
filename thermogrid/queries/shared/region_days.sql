-- uses: city_days_in_millionths
SELECT region_id, date, avg(temp_millionths) / 1e6 AS t, max(avg_demand_mwh) AS d,
       greatest(65 - t, 0) AS h, greatest(t - 65, 0) AS c
FROM city_days_in_millionths
WHERE region_id IS NOT NULL
GROUP BY region_id, date
