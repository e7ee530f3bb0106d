-- uses: latest_demand, first_hours
-- Each request's latest usable response with the statistics of its first 24 readings.
SELECT region_id, date, count(value) > count(demand_mwh) AS has_bad_value,
       round_even(sum(round(demand_mwh * 1e6)) / (count(demand_mwh) * 1e4), 0) / 100 AS avg_demand_mwh,
       max(demand_mwh) AS max_demand_mwh, min(demand_mwh) AS min_demand_mwh,
       count(demand_mwh)::INTEGER AS hours_collected
FROM latest_demand LEFT JOIN first_hours USING (fetch_id)
GROUP BY region_id, date
