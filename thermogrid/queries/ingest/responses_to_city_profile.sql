-- uses: weather_landing_job, energy_landing_job
SELECT city, count(*) AS days, avg(temp_mean_f) AS avg_temp, avg(avg_demand_mwh) AS avg_demand,
       max(avg_demand_mwh) AS peak_demand, min(temp_mean_f) AS coldest_day
FROM (
    SELECT *
    FROM weather_landing_job JOIN energy_landing_job USING (city, date)
    WHERE temp_mean_f IS NOT NULL AND avg_demand_mwh IS NOT NULL
    QUALIFY bool_and(temp_mean_f BETWEEN -60 AND 140 AND avg_demand_mwh > 0 AND avg_demand_mwh <= 500000)
            OVER (PARTITION BY date)
)
GROUP BY city
