-- uses: degree_fits
WITH normals AS (
    SELECT *, avg(h) OVER same_month AS normal_h, avg(c) OVER same_month AS normal_c
    FROM region_days
    WINDOW same_month AS (PARTITION BY region_id, month(date))
), slopes AS (SELECT region_id, heating, cooling FROM degree_fits WHERE balance_f = 65 AND year IS NULL)
SELECT region_id, strftime(date, '%Y') AS year, count(*) AS days, avg(d) AS actual_mwh,
       avg(d + heating * (normal_h - h) + cooling * (normal_c - c)) AS normalized_mwh
FROM normals JOIN slopes USING (region_id)
GROUP BY ALL
