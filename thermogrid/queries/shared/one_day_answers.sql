-- uses: usable_weather
-- The latest usable answers, on the dates for which every listed city has one.
SELECT city, start_date AS date, max(fetch_id) AS fetch_id
FROM usable_weather JOIN city_list USING (city)
WHERE start_date = end_date
GROUP BY city, start_date
QUALIFY count(*) OVER (PARTITION BY start_date) = (SELECT count(*) FROM city_list)
