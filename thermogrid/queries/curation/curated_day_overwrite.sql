-- uses: city_days
WITH prompt_weather AS (
    SELECT * FROM weather_rows WHERE timezone('UTC', ingested_at)::DATE <= folder_date + 1
    QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY record_id DESC) = 1
), prompt_energy AS (
    SELECT * FROM energy_rows WHERE timezone('UTC', ingested_at)::DATE <= folder_date + 1
    QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY record_id DESC) = 1
), reloaded AS (
    SELECT city, date, region_id, temp_mean_f, avg_demand_mwh, 2 AS load_no FROM city_days WHERE year(date) = 2024
)
FROM reloaded
UNION ALL
SELECT city, day, region_id, temp_mean_f, avg_demand_mwh, 1
FROM prompt_weather JOIN prompt_energy USING (city, day)
WHERE temp_mean_f BETWEEN -60 AND 140 AND avg_demand_mwh > 0 AND avg_demand_mwh <= 500000
  AND day NOT IN (SELECT date FROM reloaded)
