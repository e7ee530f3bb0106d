-- uses: weather_rows, energy_rows
WITH keys AS (
    SELECT dataset, city, day, timezone('UTC', min(ingested_at))::DATE - day AS delay, count(DISTINCT record_id) AS versions
    FROM (
        SELECT 'weather' AS dataset, city, day, record_id, ingested_at FROM weather_rows
        UNION ALL SELECT 'energy', city, day, record_id, ingested_at FROM energy_rows
    )
    WHERE city IS NOT NULL AND day IS NOT NULL
    GROUP BY dataset, city, day
)
SELECT dataset, date_trunc('month', day)::DATE AS month_start, count(*) AS city_days,
       count(*) FILTER (delay > 2) AS late_city_days, count(*) FILTER (versions > 1) AS corrected_city_days,
       avg(delay) AS avg_delay_days, max(delay)::INTEGER AS max_delay_days
FROM keys
GROUP BY ALL
