-- uses: city_days
SELECT d.city, d.season, lag_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT d.avg_demand_mwh) > 1 AND count(DISTINCT t.temp_mean_f) > 1
            THEN corr(d.avg_demand_mwh, t.temp_mean_f) END AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_days FROM city_days) d
JOIN city_days t ON t.city = d.city AND t.date = d.date - lag_days
GROUP BY d.city, d.season, lag_days
