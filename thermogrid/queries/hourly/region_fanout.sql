-- uses: daily_demand_rollup
SELECT city, date, region_id, avg_demand_mwh, max_demand_mwh, min_demand_mwh, hours_collected
FROM daily_demand_rollup JOIN region_map USING (region_id)
