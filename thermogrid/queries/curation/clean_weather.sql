-- uses: weather_rows
SELECT city, day AS date, temp_max_f, temp_min_f, temp_mean_f, precipitation_mm, windspeed_max_kmh
FROM weather_rows
WHERE temp_mean_f IS NOT NULL
