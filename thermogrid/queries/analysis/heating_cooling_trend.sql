-- uses: degree_fits
SELECT y.region_id, y.year, y.days, y.mean_h * y.days AS heating_degree_days, y.mean_c * y.days AS cooling_degree_days,
       y.heating AS heating_mwh_per_f, y.cooling AS cooling_mwh_per_f,
       y.heating - p.heating AS heating_change, y.cooling - p.cooling AS cooling_change
FROM degree_fits y
LEFT JOIN degree_fits p ON p.region_id = y.region_id AND p.balance_f = 65 AND p.year::INTEGER = y.year::INTEGER - 1
WHERE y.balance_f = 65 AND y.year IS NOT NULL
