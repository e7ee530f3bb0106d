-- uses: city_days
WITH norms AS (
    SELECT city, season, avg(avg_demand_mwh) AS norm_mwh, avg(temp_mean_f) AS norm_f,
           CASE WHEN count(DISTINCT avg_demand_mwh) > 1 THEN stddev_samp(avg_demand_mwh) END AS spread_mwh,
           CASE WHEN count(DISTINCT temp_mean_f) > 1 THEN stddev_samp(temp_mean_f) END AS spread_f
    FROM city_days
    GROUP BY city, season
)
SELECT city, date, season, temp_mean_f, avg_demand_mwh, norm_mwh,
       (avg_demand_mwh - norm_mwh) / spread_mwh AS demand_z, (temp_mean_f - norm_f) / spread_f AS temp_z,
       CASE WHEN temp_z > 2 THEN 'warm_outlier' WHEN temp_z < -2 THEN 'cold_outlier' ELSE 'normal' END AS weather
FROM city_days JOIN norms USING (city, season)
WHERE demand_z > 2
