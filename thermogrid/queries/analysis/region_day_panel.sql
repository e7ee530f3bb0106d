-- uses: city_days
SELECT region_id, date, count(*) AS cities, avg(temp_mean_f) AS temp_f, max(avg_demand_mwh) AS demand_mwh,
       count(*) FILTER (kind = 'hot') AS hot_cities, count(*) FILTER (kind = 'cold') AS cold_cities
FROM city_days
WHERE region_id IS NOT NULL
GROUP BY region_id, date
