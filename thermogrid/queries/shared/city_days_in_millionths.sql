-- uses: city_days
-- Whole numbers add up exactly, so one division of their sum lands on a tie only if the true mean does.
SELECT *, round(temp_mean_f * 1e6) AS temp_millionths, round(avg_demand_mwh * 1e6) AS demand_millionths
FROM city_days
