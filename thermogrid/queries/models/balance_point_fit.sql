-- uses: degree_fits
SELECT region_id, days, balance_f, base AS base_mwh, heating AS heating_mwh_per_f, cooling AS cooling_mwh_per_f,
       1 - avg((d - base - heating * greatest(balance_f - t, 0) - cooling * greatest(t - balance_f, 0)) ^ 2) / dd AS r_squared
FROM degree_fits JOIN region_days USING (region_id)
WHERE year IS NULL AND is_unique AND varies
GROUP BY region_id, days, balance_f, base, heating, cooling, dd
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY round(r_squared, 11) DESC, balance_f) = 1
