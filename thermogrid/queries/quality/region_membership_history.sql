-- uses: newest_energy
WITH days AS (
    SELECT city, region_id, day,
           row_number() OVER (PARTITION BY city ORDER BY day)
           - row_number() OVER (PARTITION BY city, region_id ORDER BY day) AS stretch
    FROM newest_energy
    WHERE region_id IS NOT NULL
)
SELECT city, row_number() OVER in_order - 1 AS moves_before, region_id, min(day) AS first_date, max(day) AS last_date,
       count(*) AS days, lead(region_id) OVER in_order IS NULL AS is_current
FROM days
GROUP BY city, region_id, stretch
WINDOW in_order AS (PARTITION BY city ORDER BY min(day))
