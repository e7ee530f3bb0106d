SELECT region_id, count(*) AS city_count, list(city ORDER BY city) AS cities
FROM region_map
GROUP BY region_id
