-- uses: hourly_readings
WITH ramps AS (
    SELECT h.*, round(h.demand - p.demand, 6) AS ramp
    FROM hourly_readings h
    LEFT JOIN hourly_readings p ON p.region_id = h.region_id AND p.instant = h.instant - INTERVAL 1 HOUR
    WHERE h.demand IS NOT NULL
)
SELECT region_id, date, count(*)::INTEGER AS hours, max(demand) AS peak_mwh,
       first(hour ORDER BY demand DESC, hour) AS peak_hour,
       CASE WHEN max(demand) > 0 THEN avg(demand) / max(demand) END AS load_factor,
       max(ramp) AS max_ramp_mwh, first(hour ORDER BY ramp DESC, hour) FILTER (ramp IS NOT NULL) AS ramp_hour
FROM ramps
GROUP BY region_id, date
