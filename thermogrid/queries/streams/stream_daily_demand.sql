-- uses: daily_demand_rollup
SELECT *, hours_collected = 24 AS is_complete FROM daily_demand_rollup
