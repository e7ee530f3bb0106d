-- uses: hourly_readings
SELECT region_id, date, round_even(sum(round(demand * 1e6)) / (count(demand) * 1e4), 0) / 100 AS avg_demand_mwh,
       max(demand) AS max_demand_mwh, min(demand) AS min_demand_mwh, count(demand)::INTEGER AS hours_collected
FROM hourly_readings
GROUP BY region_id, date
