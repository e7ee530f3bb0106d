-- uses: daily_demand_rollup, newest_energy
WITH landed AS (
    SELECT region_id, day AS date, avg_demand_mwh AS landed_mwh, hours_collected AS landed_hours
    FROM newest_energy
    QUALIFY row_number() OVER (PARTITION BY region_id, day ORDER BY record_id DESC) = 1
)
SELECT region_id, date, avg_demand_mwh AS feed_mwh, hours_collected AS feed_hours, landed_mwh, landed_hours,
       CASE WHEN landed_mwh IS NULL THEN 'missing'
            WHEN NOT (landed_mwh > 0 AND landed_mwh <= 500000) THEN 'implausible'
            WHEN landed_hours < feed_hours THEN 'short'
            WHEN 100 * abs(round(landed_mwh * 1e6) - round(feed_mwh * 1e6)) > round(landed_mwh * 1e6) THEN 'differs'
            ELSE 'agrees' END AS verdict
FROM daily_demand_rollup LEFT JOIN landed USING (region_id, date)
WHERE hours_collected > 0
