-- uses: region_days
-- Least squares per region and balance point, for each year and, under a null year, for all.
-- A fit is unique if there are days on both sides and at least three different temperatures.
WITH days AS (
    SELECT region_id, strftime(date, '%Y') AS year, t, d, balance_f,
           greatest(balance_f - t, 0) AS h, greatest(t - balance_f, 0) AS c
    FROM (SELECT region_id, date, t, d, unnest(range(50, 76))::INTEGER AS balance_f FROM region_days)
), moments AS (
    SELECT region_id, balance_f, year, count(*) AS days, avg(h) AS mean_h, avg(c) AS mean_c, avg(d) AS mean_d,
           var_pop(h) AS hh, var_pop(c) AS cc, var_pop(d) AS dd,
           covar_pop(h, c) AS hc, covar_pop(h, d) AS hd, covar_pop(c, d) AS cd,
           max(h) > 0 AND max(c) > 0 AND count(DISTINCT t) >= 3 AS is_unique, min(d) < max(d) AS varies
    FROM days
    GROUP BY region_id, balance_f, ROLLUP (year)
)
SELECT *,
       CASE WHEN is_unique THEN (hd * cc - cd * hc) / (hh * cc - hc * hc) END AS heating,
       CASE WHEN is_unique THEN (cd * hh - hd * hc) / (hh * cc - hc * hc) END AS cooling,
       mean_d - heating * mean_h - cooling * mean_c AS base
FROM moments
