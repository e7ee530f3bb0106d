-- uses: newest_energy
WITH groups AS (
    SELECT region_id, day AS date, list(city) AS present, count(DISTINCT avg_demand_mwh) AS distinct_demands
    FROM newest_energy
    WHERE region_id IS NOT NULL
    GROUP BY ALL
), members AS (SELECT region_id, list(city) AS mapped FROM region_map GROUP BY ALL)
SELECT region_id, date, len(present) AS cities, distinct_demands,
       len(list_filter(present, lambda c: NOT list_contains(coalesce(mapped, []), c))) AS foreign_cities,
       len(list_filter(coalesce(mapped, []), lambda c: NOT list_contains(present, c))) AS absent_cities
FROM groups LEFT JOIN members USING (region_id)
WHERE distinct_demands > 1 OR foreign_cities > 0 OR absent_cities > 0
