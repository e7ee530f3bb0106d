-- uses: energy_rows
SELECT city, day AS date, region_id, avg_demand_mwh, max_demand_mwh, min_demand_mwh, hours_collected
FROM energy_rows
WHERE avg_demand_mwh IS NOT NULL
