-- uses: city_days
SELECT city, date, avg_demand_mwh, (count(*) OVER recent)::INTEGER AS baseline_days,
       avg(avg_demand_mwh) OVER recent AS baseline_mwh, avg(temp_mean_f) OVER recent AS baseline_temp_f,
       avg_demand_mwh / baseline_mwh AS demand_ratio,
       coalesce(avg_demand_mwh > max(avg_demand_mwh) OVER earlier, false) AS is_record
FROM city_days
WINDOW recent AS (PARTITION BY city ORDER BY date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
       earlier AS (PARTITION BY city ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
