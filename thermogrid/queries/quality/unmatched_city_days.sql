-- uses: weather_rows, energy_rows
WITH records AS (
    FROM (
        SELECT 'weather' AS source, city, day, temp_mean_f AS measure FROM weather_rows
        UNION ALL SELECT 'energy', city, day, avg_demand_mwh FROM energy_rows
    )
    WHERE city IS NOT NULL AND day IS NOT NULL
), lone AS (
    SELECT city, day, CASE min(source) WHEN 'weather' THEN 'energy' ELSE 'weather' END AS missing_source
    FROM records
    WHERE measure IS NOT NULL
    GROUP BY city, day
    HAVING count(DISTINCT source) = 1
)
SELECT city, day AS date, missing_source,
       CASE WHEN EXISTS (FROM records r WHERE source = missing_source AND r.city = l.city AND r.day = l.day) THEN 'null_measure'
            WHEN NOT EXISTS (FROM records r WHERE source = missing_source AND r.city = l.city) THEN 'unknown_city'
            WHEN NOT EXISTS (FROM records r WHERE source = missing_source AND r.day = l.day) THEN 'missing_day'
            ELSE 'missing_record' END AS reason
FROM lone l
