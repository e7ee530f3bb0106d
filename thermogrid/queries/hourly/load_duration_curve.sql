-- uses: hourly_readings
SELECT region_id, pct_of_hours, demands[(pct_of_hours * len(demands) + 99) // 100] AS demand_mwh,
       CASE WHEN demands[1] > 0 THEN demand_mwh / demands[1] END AS share_of_peak
FROM (
    SELECT region_id, list(demand ORDER BY demand DESC) AS demands, unnest(range(5, 101, 5))::INTEGER AS pct_of_hours
    FROM hourly_readings
    WHERE demand IS NOT NULL
    GROUP BY region_id
)
