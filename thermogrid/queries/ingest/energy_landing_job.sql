-- uses: demand_requests
-- Leaves out `ingested_at`, the time of the run.
SELECT city, region_id, date, avg_demand_mwh, max_demand_mwh, min_demand_mwh, hours_collected
FROM demand_requests JOIN region_map USING (region_id)
WHERE NOT has_bad_value
