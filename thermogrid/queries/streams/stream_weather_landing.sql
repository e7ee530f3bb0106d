-- uses: weather_payload_flatten
SELECT city, date, fetch_id, temp_max_f, temp_min_f, temp_mean_f, precipitation_mm, windspeed_max_kmh
FROM weather_payload_flatten
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY fetch_id DESC, entry_no) = 1
