-- uses: city_days
SELECT city, min(date) AS start_date, max(date) AS end_date, kind, count(*)::INTEGER AS days,
       CASE kind WHEN 'hot' THEN max(temp_mean_f) ELSE min(temp_mean_f) END AS extreme_temp_f,
       avg(avg_demand_mwh) AS mean_demand_mwh, max(avg_demand_mwh) AS peak_demand_mwh,
       first(date ORDER BY avg_demand_mwh DESC, date) AS peak_date
FROM (SELECT *, date - (row_number() OVER (PARTITION BY city, kind ORDER BY date))::INTEGER AS spell FROM city_days)
WHERE kind <> 'moderate'
GROUP BY city, kind, spell
HAVING count(*) >= 3
