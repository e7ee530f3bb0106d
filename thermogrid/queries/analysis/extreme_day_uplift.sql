-- uses: city_days
WITH kinds AS (SELECT city, season, kind, count(*) AS days, avg(avg_demand_mwh) AS mwh FROM city_days GROUP BY ALL)
SELECT city, season, x.kind, x.days AS extreme_days, x.mwh AS extreme_mwh,
       coalesce(m.days, 0) AS moderate_days, m.mwh AS moderate_mwh, x.mwh / m.mwh AS demand_ratio
FROM kinds x LEFT JOIN (FROM kinds WHERE kind = 'moderate') m USING (city, season)
WHERE x.kind <> 'moderate'
