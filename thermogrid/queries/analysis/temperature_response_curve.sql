-- uses: city_days
SELECT region_id, (floor(temp_mean_f / 5) * 5)::INTEGER AS bin_from_f, count(*) AS city_days,
       count(DISTINCT date) AS dates, avg(avg_demand_mwh) AS mean_mwh,
       list(avg_demand_mwh ORDER BY avg_demand_mwh)[(95 * count(*) + 99) // 100] AS p95_mwh
FROM city_days
WHERE region_id IS NOT NULL
GROUP BY region_id, bin_from_f
