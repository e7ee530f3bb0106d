-- uses: hourly_readings
WITH measured AS (
    SELECT *, max(demand) OVER (PARTITION BY region_id, date) AS own_peak_mwh FROM hourly_readings WHERE demand IS NOT NULL
), peaks AS (
    SELECT date, hour, sum(round(demand * 1e6)) / 1e6 AS system_mwh
    FROM measured
    GROUP BY date, hour
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY system_mwh DESC, hour) = 1
)
SELECT date, region_id, hour AS peak_hour, system_mwh, demand AS demand_mwh,
       demand / nullif(system_mwh, 0) AS share, own_peak_mwh
FROM measured JOIN peaks USING (date, hour)
