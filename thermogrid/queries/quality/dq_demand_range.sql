-- uses: joined_rows
SELECT city, date, region_id, avg_demand_mwh
FROM joined_rows
WHERE NOT (avg_demand_mwh > 0 AND avg_demand_mwh <= 500000) OR isnan(avg_demand_mwh)
