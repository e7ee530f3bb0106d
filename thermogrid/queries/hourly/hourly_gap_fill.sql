-- uses: hourly_readings
WITH steps AS (
    SELECT *, lead(demand) OVER in_order AS next_demand, date_diff('hour', instant, lead(instant) OVER in_order) AS hours
    FROM hourly_readings
    WHERE demand IS NOT NULL
    WINDOW in_order AS (PARTITION BY region_id ORDER BY instant)
)
SELECT region_id, strftime(instant + to_hours(step), '%Y-%m-%dT%H') AS period, (hours - 1)::INTEGER AS gap_hours,
       CASE WHEN gap_hours <= 6 THEN (demand * (hours - step) + next_demand * step) / hours END AS filled_mwh
FROM (SELECT *, unnest(range(1, hours)) AS step FROM steps)
