SELECT city, count(*) FILTER (is_weather) AS weather_rows, count(*) FILTER (NOT is_weather) AS energy_rows,
       min(folder_date) AS first_seen, max(folder_date) AS last_seen,
       (
           SELECT min(l.city) FROM city_list l
           WHERE lower(strip_accents(trim(l.city))) = lower(strip_accents(trim(r.city)))
       ) AS probable_city
FROM (
    SELECT city, folder_date, true AS is_weather FROM raw_weather
    UNION ALL SELECT city, folder_date, false FROM raw_energy
) r
WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM city_list)
GROUP BY city
