-- uses: one_day_answers, weather_payload_flatten
-- Leaves out `ingested_at`, the time of the run.
SELECT city, date, temp_max_f, temp_min_f, temp_mean_f, precipitation_mm, windspeed_max_kmh
FROM one_day_answers JOIN weather_payload_flatten USING (fetch_id, city, date)
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY entry_no) = 1
