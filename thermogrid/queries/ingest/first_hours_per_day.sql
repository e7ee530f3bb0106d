-- uses: latest_demand, first_hours, demand_requests
SELECT * EXCLUDE (value)
FROM latest_demand JOIN first_hours USING (fetch_id)
WHERE (region_id, date) IN (SELECT (region_id, date) FROM demand_requests WHERE NOT has_bad_value)
  AND region_id IN (SELECT region_id FROM region_map)
