-- uses: joined_rows
WITH filed AS (
    SELECT last_day(folder_date) AS end_date, count(*) FILTER (is_weather) AS weather_rows,
           count(*) FILTER (NOT is_weather) AS energy_rows
    FROM (SELECT folder_date, true AS is_weather FROM raw_weather UNION ALL SELECT folder_date, false FROM raw_energy)
    GROUP BY ALL
), in_run AS (
    SELECT *, count(*) OVER (PARTITION BY city, date) AS key_rows, count(*) OVER (PARTITION BY date) AS date_rows
    FROM joined_rows
    WHERE last_day(weather_folder) = last_day(date) AND last_day(energy_folder) = last_day(date)
), assessed AS (
    SELECT last_day(date) AS end_date, count(*) AS pairs,
           CASE WHEN max(key_rows) > 1 THEN 'duplicate_keys'
                WHEN bool_or(temp_mean_f NOT BETWEEN -60 AND 140) THEN 'temperature_range'
                WHEN NOT bool_and(avg_demand_mwh > 0 AND avg_demand_mwh <= 500000) THEN 'demand_range' END AS failed_rule,
           coalesce(min(hours_collected) < 24, false)::INTEGER + (min(date_rows) < 40)::INTEGER AS soft_failures
    FROM in_run
    GROUP BY last_day(date)
)
SELECT date_trunc('month', end_date)::DATE AS start_date, end_date, weather_rows, energy_rows,
       coalesce(pairs, 0) AS joined_rows, failed_rule,
       CASE WHEN failed_rule IS NULL THEN coalesce(pairs, 0) ELSE 0 END AS written_rows,
       CASE WHEN failed_rule IS NULL THEN coalesce(soft_failures, 0) END AS warnings
FROM filed LEFT JOIN assessed USING (end_date)
