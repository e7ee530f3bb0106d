-- uses: weather_rows, energy_rows
-- Builds the whole table as of every load and compares each with the one before.
WITH loads AS (
    SELECT load_month, row_number() OVER (ORDER BY load_month) AS n
    FROM (
        SELECT DISTINCT date_trunc('month', timezone('UTC', ingested_at))::DATE AS load_month
        FROM (SELECT ingested_at FROM raw_weather UNION ALL SELECT ingested_at FROM raw_energy)
    )
), weather AS (
    SELECT n, city, day, record_id AS weather_id, temp_mean_f
    FROM weather_rows JOIN loads ON timezone('UTC', ingested_at)::DATE <= last_day(load_month)
    QUALIFY row_number() OVER (PARTITION BY n, city, day ORDER BY record_id DESC) = 1
), energy AS (
    SELECT n, city, day, record_id AS energy_id, avg_demand_mwh
    FROM energy_rows JOIN loads ON timezone('UTC', ingested_at)::DATE <= last_day(load_month)
    QUALIFY row_number() OVER (PARTITION BY n, city, day ORDER BY record_id DESC) = 1
), snapshots AS (
    SELECT n, city, day, weather_id || '/' || energy_id AS version
    FROM weather JOIN energy USING (n, city, day)
    WHERE temp_mean_f BETWEEN -60 AND 140 AND avg_demand_mwh > 0 AND avg_demand_mwh <= 500000
), compared AS (
    FROM snapshots FULL JOIN (SELECT n + 1 AS n, city, day, version AS old FROM snapshots) USING (n, city, day)
)
SELECT load_month, count(version) FILTER (old IS NULL) AS inserted, count(version) FILTER (version <> old) AS updated,
       count(old) FILTER (version IS NULL) AS deleted, count(version) AS table_rows
FROM loads LEFT JOIN compared USING (n)
GROUP BY load_month
