-- uses: newest_weather
-- Measures every gap against every donor of its day.
WITH days AS (
    SELECT city, day AS date, radians(lat) AS phi, radians(lon) AS lam, temp_mean_f,
           coalesce(temp_mean_f BETWEEN -60 AND 140, false) AS good
    FROM newest_weather JOIN city_list USING (city)
), nearest AS (
    SELECT g.city, date, d.city AS donor_city,
           2 * 6371 * asin(sqrt(least(
               sin((d.phi - g.phi) / 2) ^ 2 + cos(g.phi) * cos(d.phi) * sin((d.lam - g.lam) / 2) ^ 2, 1
           ))) AS distance_km,
           d.temp_mean_f AS filled_temp_f
    FROM days g JOIN days d USING (date)
    WHERE NOT g.good AND d.good AND distance_km <= 300
    QUALIFY row_number() OVER (PARTITION BY g.city, date ORDER BY round(distance_km, 9), d.city) = 1
)
SELECT city, date, donor_city, distance_km, filled_temp_f
FROM days LEFT JOIN nearest USING (city, date)
WHERE NOT good
