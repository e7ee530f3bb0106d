-- uses: degree_fits
SELECT region_id, days, base AS base_mwh, 10 * heating AS heating_mwh_per_10f, 10 * cooling AS cooling_mwh_per_10f,
       100 * heating_mwh_per_10f / mean_d AS heating_pct_per_10f, 100 * cooling_mwh_per_10f / mean_d AS cooling_pct_per_10f
FROM degree_fits
WHERE balance_f = 65 AND year IS NULL
